"""The declared schemas of all input tables. Timestamps are timezone-naive and represent UTC."""

SCHEMAS = {
    "repos": "repo_id bigint, repo_url string, commit_hash string, checkout_entries array<string>",
    "identifier_tests": """
        map_id bigint, repo_id bigint, import_filepath string, import_name string,
        test_filepath string, test_name string, is_valid boolean, identifier_content string,
        identifier_header_content string, identifier_body_content string,
        file_prefix_to_identifier string, file_suffix_to_identifier string,
        mapped_at timestamp_ntz""",
    "source_files": "file_id bigint, repo_id bigint, file_path string, file_bytes binary",
    "polyglot_files": "file_id bigint, repo_id bigint, file_path string, file_bytes binary",
    "syntax_patterns": "pattern_id bigint, pattern_name string, lang string, elements array<string>",
    "language_bindings": "entry_no bigint, lang string, file_extensions array<string>",
    "fim_problems": """
        problem_id bigint, repo_url string, commit_hash string, import_filepath string,
        import_name string, prefix string, middle string, suffix string, strategy string,
        context_items array<struct<filename: string, retrieved_chunk: string>>""",
    "model_configs": """
        config_id bigint, model_name string, template_name string, temperature double,
        max_tokens int, top_p double, stop_sequences array<string>""",
    "predictions": """
        prediction_id bigint, problem_id bigint, config_id bigint, predicted_code string,
        saved_at timestamp_ntz""",
    "editor_requests": """
        request_id bigint, user_input string, response_json string, requested_at timestamp_ntz""",
    "labelled_texts": "text_id bigint, split_name string, post_text string, label_id bigint",
    "label_classes": "label_id bigint, class_name string",
    "token_vocab": "token_id bigint, piece string, is_special boolean",
    "loss_steps": """
        record_id bigint, run_id bigint, epoch_no int, phase string, step_no int, loss double,
        predicted_tokens array<bigint>, logged_at timestamp_ntz""",
}

OPTIONAL_COLUMNS = ("mapped_at", "context_items", "top_p", "stop_sequences")

# Required columns of externally produced mappings and datasets; ids can be derived from them.
MAPPING_COLUMNS = (
    "import_filepath",
    "import_name",
    "test_filepath",
    "test_name",
    "is_valid",
    "identifier_content",
    "identifier_header_content",
    "identifier_body_content",
    "file_prefix_to_identifier",
    "file_suffix_to_identifier",
)
PROBLEM_COLUMNS = (
    "repo_url",
    "commit_hash",
    "import_filepath",
    "import_name",
    "prefix",
    "middle",
    "suffix",
    "strategy",
)
