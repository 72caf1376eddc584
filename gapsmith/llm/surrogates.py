"""Pseudonymizes PII and credentials with keyed, format-preserving surrogates, using only built-in SQL functions.

A surrogate preserves the original's type, script, case and format; check digits stay valid, and names
keep their gender. The mapping from entities to surrogates is one-to-one across the corpus.
"""

import hmac
import itertools
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    left,
    lit,
    lower,
    lpad,
    map_keys,
    min_by,
    monotonically_increasing_id,
    overlay,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    regexp_substr,
    repeat,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from gapsmith.functions.arrays import let, record, running_totals
from gapsmith.functions.text import or_empty_string
from gapsmith.llm import entities
from gapsmith.llm.documents import wrap_documents, unwrap_documents
from gapsmith.llm.entities import split_characters
from gapsmith.operators.skew import lookup_join
from gapsmith.session import checkpoint, checkpoint_with_metric

# A character's replacement is sampled from the first of these classes that contains it.
_CHARACTER_CLASSES = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "ъь",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρτφχψ",
)
# Fallback for other characters: an inclusive code point range of letters for each script.
_SCRIPTS = {
    "Arabic": (0x0628, 0x063A),
    "Cyrillic": (0x0430, 0x0449),
    "Devanagari": (0x0915, 0x0928),
    "Greek": (0x03B1, 0x03C1),
    "Han": (0x4E00, 0x4E3F),
    "Hangul": (0xAC00, 0xAC3F),
    "Hebrew": (0x05D0, 0x05EA),
    "Hiragana": (0x304B, 0x3062),
    "Katakana": (0x30AB, 0x30C2),
}
# Family name suffixes that indicate gender.
_GENDERED_ENDINGS = (
    "ова|ева|ина|ская|ов|ев|ин|ский|ová|ova|ov|ska|ski|dóttir|son|ου|ος|ης|ας"
)
# Per gender: replacements for unknown given names, and Latin, Cyrillic and Greek suffixes for generated names.
FALLBACK_NAMES = {
    "female": "agatha beatrice cecilia dorothy edith flora gertrude harriet imogen judith lydia matilda nora ruth vera",
    "male": "albert bernard cedric dennis edmund felix gilbert harold ivor jasper leonard miles norman oscar victor",
}
_GIVEN_ENDINGS = {"female": ("ina", "ина", "ίνα"), "male": ("us", "ий", "ος")}
# These kinds are not identifying on their own, and are permuted within their lists.
_PERMUTED_KINDS = ("given_name", "initial")

_ATTEMPTS_PER_PASS, _ATTEMPTS_PER_WIDTH = 16, 32
_ENTITY_LIST_SCHEMA = "array<struct<kind: string, start: int, n_chars: int>>"


def _match_case(template: Column, character: Column) -> Column:
    return when(template.rlike(r"\p{Lu}"), upper(character)).otherwise(character)


def _randomize_characters(text: Column, seed: Column) -> Column:
    """Replace each letter and digit in ``text`` with a random one of the same class. Hex strings remain valid hex."""

    def get_alphabet(letter: Column, is_hex: Column) -> Column:
        cases = when(is_hex & lit("abcdef").contains(letter), "abcdef")
        for char_class in _CHARACTER_CLASSES:
            cases = cases.when(lit(char_class).contains(letter), char_class)
        cases = cases.when(~letter.rlike(r"[\p{L}\p{N}]"), letter)
        for script, (first, last) in _SCRIPTS.items():
            cases = cases.when(
                letter.rlike(rf"\p{{Is{script}}}"),
                "".join(map(chr, range(first, last + 1))),
            )
        return cases.otherwise(string.ascii_lowercase)

    def randomize_text(is_hex: Column) -> Column:
        def randomize_character(character: Column, index: Column) -> Column:
            def sample_from(alphabet: Column) -> Column:
                return substr(
                    alphabet,
                    pmod(xxhash64(seed, index), F.length(alphabet)).cast("int") + 1,
                    lit(1),
                )

            return _match_case(
                character,
                let(
                    let(lower(character), lambda letter: get_alphabet(letter, is_hex)),
                    sample_from,
                ),
            )

        return array_join(transform(split_characters(text), randomize_character), "")

    return let(text.rlike(r"\A(?=\D*+\d)[\p{XDigit}:]++\z"), randomize_text)


def _generate_ip_address(original: Column, seed: Column, extra_width: Column) -> Column:
    def generate_octet(digits: Column, index: Column) -> Column:
        width_index = F.length(digits) - 1
        min_value = lit([0, 10, 100])[width_index]
        num_values = lit([10, 90, 156])[width_index]
        octet_hash = xxhash64(seed, index)
        return (
            when(extra_width == 0, min_value + pmod(octet_hash, num_values))
            .otherwise(pmod(octet_hash, 256 * extra_width))
            .cast("string")
        )

    return array_join(transform(split(original, r"\."), generate_octet), ".")


def _generate_street_address(
    original: Column, randomized: Column, extra_width: Column
) -> Column:
    """Restore the original street type in ``randomized`` and ensure the house number has no leading zero."""
    street_pattern = lit(entities.STREET_WORD)
    restored = overlay(
        randomized,
        regexp_substr(original, street_pattern),
        regexp_instr(original, street_pattern) + extra_width,
    )
    return regexp_replace(restored, r"(?<!\d)0", "1")


def _permute_given_names(key: str) -> Column:
    """Build a map that applies a keyed cyclic permutation to initials and to the names of each script and gender."""
    pairs = []
    for name_group in (
        *entities.GIVEN_NAMES.values(),
        " ".join(string.ascii_lowercase),
    ):
        names = sorted(
            name_group.lower().split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        pairs += map(":".join, zip(names, [*names[1:], names[0]]))
    return str_to_map(lit(",".join(pairs)))


def _generate_gendered_name(
    gender: str, stem: Column, seed: Column, attempt: Column
) -> Column:
    """Return a fallback name on early attempts if ``stem`` is Latin, otherwise ``stem`` with a ``gender`` suffix."""
    fallback_names, (latin, cyrillic, greek) = (
        FALLBACK_NAMES[gender].split(),
        _GIVEN_ENDINGS[gender],
    )
    is_latin = stem.rlike(r"\p{IsLatin}")
    is_cyrillic = stem.rlike(r"\p{IsCyrillic}")
    is_greek = stem.rlike(r"\p{IsGreek}")
    suffix = when(is_latin, latin).when(is_cyrillic, cyrillic).when(is_greek, greek)
    sampled_name = lit(fallback_names)[
        pmod(xxhash64(seed), lit(len(fallback_names))).cast("int")
    ]
    return when(is_latin & (attempt < _ATTEMPTS_PER_PASS // 2), sampled_name).otherwise(
        concat_ws("", stem, suffix)
    )


def _propose_surrogates(pending: DataFrame, key: str, attempts: range) -> DataFrame:
    """Generate a candidate ``surrogate`` for each entity and attempt.

    Later attempts produce longer values, so assignment cannot stall when a format's value space is exhausted.
    """
    kind = col("kind")
    original = col("identity")
    attempt = col("attempt")
    pattern = (
        when(kind == "email", r"()(.+)(\.[^.]+)")
        .when(kind == "name", rf"()(.{{2,}}?)({_GENDERED_ENDINGS}|)\z")
        .when(kind == "phone", "(.)(.+)()")
        .when(kind == "card", "(.)(.+).()")
        .when(kind == "iban", "(..)..(.+)()")
        .otherwise("(?s)()(.+)()")
    )
    prefix, body, suffix = (
        call_function("regexp_extract", original, pattern, lit(group))
        for group in (1, 2, 3)
    )
    secret = lit(hmac.digest(key.encode(), b"surrogates", "sha256").hex())
    seed = sha2(
        concat(secret, sha2(concat_ws("\n", secret, kind, attempt, original), 256)), 256
    )
    extra_width = floor(attempt / _ATTEMPTS_PER_WIDTH).cast("int")
    padded_body = concat(repeat(left(body, lit(1)), extra_width), body)
    candidates = (
        pending.select(
            "kind", "identity", "gender", explode(lit(list(attempts))).alias("attempt")
        )
        .select(
            "*",
            seed.alias("seed"),
            prefix.alias("head"),
            padded_body.alias("body"),
            suffix.alias("ending"),
        )
        .withColumn("body", _randomize_characters(col("body"), col("seed")))
    )
    luhn_check_digit = (
        10 - entities.luhn_remainder(concat("head", "body", lit("0")))
    ) % 10
    iban_check_digits = 98 - entities.iban_remainder(concat("head", lit("00"), "body"))
    surrogate = (
        when(kind.isin(*_PERMUTED_KINDS), _permute_given_names(key)[original])
        .when(
            col("gender") == "female",
            _generate_gendered_name("female", col("body"), col("seed"), attempt),
        )
        .when(
            col("gender") == "male",
            _generate_gendered_name("male", col("body"), col("seed"), attempt),
        )
        .when(kind == "ipv4", _generate_ip_address(original, col("seed"), extra_width))
        .when(
            kind == "address",
            _generate_street_address(original, col("body"), extra_width),
        )
        .when(kind == "card", concat("head", "body", luhn_check_digit.cast("string")))
        .when(
            kind == "iban",
            concat("head", lpad(iban_check_digits.cast("string"), 2, "0"), "body"),
        )
        .otherwise(concat("head", "body", "ending"))
    )
    return candidates.select(
        "kind", "identity", "attempt", explode(array(surrogate)).alias("surrogate")
    )


def assign_surrogates(
    mentions: DataFrame, key: str, reserved_words: DataFrame | None = None
) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``identity`` in ``mentions``, matching ``gender`` if given.

    A candidate is rejected, and the entity retries, if it collides with a real entity in the corpus, an
    assigned surrogate, or another entity's higher-priority candidate. Names in ``reserved_words`` are also
    rejected. Only known given names and initials may map to real entities, because they are permuted. A name
    seen with both genders is treated as female.
    """
    gender = col("gender") if "gender" in mentions.columns else lit(None).cast("string")
    pending = checkpoint(
        mentions.groupBy("kind", "identity").agg(F.min(gender).alias("gender"))
    )
    known_names = mentions.sparkSession.range(1).select(
        explode(map_keys(_permute_given_names(key)))
    )
    excluded_names = (
        (known_names if reserved_words is None else known_names.union(reserved_words))
        .toDF("surrogate")
        .distinct()
    )
    real_entities = pending.where(~col("kind").isin(*_PERMUTED_KINDS)).drop("gender")
    unavailable = excluded_names.select(lit("name").alias("kind"), "surrogate").union(
        real_entities
    )
    assignments, attempts = [], range(2)
    for next_stop in itertools.count(_ATTEMPTS_PER_PASS, _ATTEMPTS_PER_PASS):
        accepted = (
            _propose_surrogates(pending, key, attempts)
            .join(unavailable, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min(struct("attempt", "identity")).alias("claim"))
            .groupBy("kind", "claim.identity")
            .agg(min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        is_unassigned = col("surrogate").isNull()
        result, num_unassigned = checkpoint_with_metric(
            pending.join(accepted, ["kind", "identity"], "left"),
            count_if(is_unassigned),
        )
        assignments.append(result.where(~is_unassigned).drop("gender"))
        if not num_unassigned:
            break
        pending = result.where(is_unassigned).drop("surrogate")
        attempts = range(attempts.stop, next_stop)
        unavailable = unavailable.unionByName(assignments[-1].drop("identity"))
    return reduce(lambda acc, df: acc.unionByName(df), assignments)


def _match_formatting(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the case and separators of the original mention ``value`` to ``surrogate``."""
    char_pattern = when(kind.isin(*entities.SEPARATED_KINDS), r"\W*+\w").otherwise(".")

    def format_character(template: Column, character: Column) -> Column:
        return concat(
            or_empty_string(left(template, F.length(template) - 1)),
            _match_case(template, character),
        )

    formatted = array_join(
        zip_with(
            regexp_extract_all(value, char_pattern, 0),
            split_characters(surrogate),
            format_character,
        ),
        "",
    )
    is_uppercase_name = kind.endswith("name") & (value == upper(value))
    replacement = (
        when(kind == "secret", surrogate)
        .when(is_uppercase_name, upper(surrogate))
        .otherwise(formatted)
    )
    return when(kind.isNull(), value).otherwise(replacement)


def _locate_entities(segments: Column, values: Column) -> Column:
    def build_spans(ends: Column) -> Column:
        def build_span(segment: Column, index: Column) -> Column:
            length = F.length(values[index])
            return record(
                kind=segment.kind, start=ends[index + 1] - length, n_chars=length
            )

        return F.filter(
            transform(segments, build_span), lambda span: span.kind.isNotNull()
        )

    lengths = zip_with(
        segments,
        values,
        lambda segment, value: F.length(segment.before) + F.length(value),
    )
    return let(let(lengths, running_totals), build_spans)


def replace_entities(
    documents: DataFrame, key: str, located_in: str | None = "entities"
) -> DataFrame:
    """Replace entities in ``text`` with surrogates, recording kinds and code point spans in column ``located_in``.

    Output is deterministic for a given ``key`` and corpus; keep the key and any logged query plans secret.
    All rows are preserved, including duplicates and null ids. All columns are preserved, except that an
    existing ``located_in`` column is overwritten. Texts without entities, including null and empty ones,
    pass through unchanged and are not shuffled.
    """
    wrapped = wrap_documents(documents, "text")
    has_mention = or_empty_string("text").rlike(entities.MENTION)
    with_mentions = checkpoint(
        wrapped.where(has_mention).select(
            monotonically_increasing_id().alias("row"),
            col("document").withField("text", lit("")).alias("document"),
            entities.split_at_entities(col("text")).alias("pieces"),
        )
    )
    kind = col("kind")
    value = col("value")
    segments = col("pieces")
    values = col("values")
    mentions = (
        with_mentions.select("row", posexplode("pieces"))
        .select("row", "pos", "col.*")
        .drop("before")
    )
    mentions = mentions.withColumn("identity", entities.normalize_entity(kind, value))
    with_names = with_mentions.where(array_contains(segments.kind, "name"))
    capitalized_words = regexp_extract_all(
        array_join(segments.before, " "), lit(entities.NAME), 0
    )
    reserved_words = with_names.select(explode(transform(capitalized_words, lower)))
    surrogates = assign_surrogates(
        mentions.where(kind.isNotNull()), key, reserved_words
    )
    replacements = (
        lookup_join(mentions, surrogates, ["kind", "identity"], ["row"])
        .select(
            "row",
            "pos",
            _match_formatting(kind, value, col("surrogate")).alias("value"),
        )
        .groupBy("row")
        .agg(sort_array(collect_list(struct("pos", "value"))).value.alias("values"))
    )
    text = array_join(
        zip_with(
            segments,
            values,
            lambda segment, replacement: concat(segment.before, replacement),
        ),
        "",
    )
    rewritten = with_mentions.join(replacements, "row").select(
        "document", text, _locate_entities(segments, values)
    )
    unchanged = wrapped.where(~has_mention).withColumn(
        "entities", array().cast(_ENTITY_LIST_SCHEMA)
    )
    span_columns = {located_in: col("entities")} if located_in else {}
    return unwrap_documents(
        unchanged.union(rewritten), text=col("text"), **span_columns
    )
