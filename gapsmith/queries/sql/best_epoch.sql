SELECT run_id, epochs, epoch_no, eval_loss, train_loss, last_eval_loss,
       epoch_no <> last_epoch AS stopped_improving
FROM (SELECT *, (count(*) OVER run)::INT AS epochs, min(eval_loss) OVER run AS lowest,
             max(epoch_no) OVER run AS last_epoch, arg_max(eval_loss, epoch_no) OVER run AS last_eval_loss
      FROM epoch_loss_report
      WHERE eval_loss IS NOT NULL
      WINDOW run AS (PARTITION BY run_id))
WHERE eval_loss - lowest <= 1e-9
QUALIFY epoch_no = min(epoch_no) OVER (PARTITION BY run_id)
