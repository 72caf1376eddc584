-- The latest record of each training or evaluation step.
SELECT *
FROM loss_steps
WHERE phase IN ('train', 'eval')
QUALIFY row_number() OVER (PARTITION BY run_id, epoch_no, phase, step_no
                           ORDER BY logged_at DESC, record_id DESC) = 1
