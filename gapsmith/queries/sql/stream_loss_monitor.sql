SELECT run_id, count(*) AS steps, arg_min(epoch_no, age) AS last_epoch, arg_min(step_no, age) AS last_step,
       avg(loss) FILTER (age <= 20 AND isfinite(loss)) AS recent_loss,
       coalesce(bool_or(NOT isfinite(loss)), false) AS diverged
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch_no DESC, step_no DESC) AS age
      FROM current_steps
      WHERE phase = 'train')
GROUP BY run_id
