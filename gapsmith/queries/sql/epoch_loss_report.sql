SELECT run_id, epoch_no,
       count(train) AS train_steps, if(bool_and(isfinite(train)), avg(train), NULL) AS train_loss,
       exp(if(train_loss <= 700, train_loss, NULL)) AS train_perplexity,
       count(eval) AS eval_steps, if(bool_and(isfinite(eval)), avg(eval), NULL) AS eval_loss,
       exp(if(eval_loss <= 700, eval_loss, NULL)) AS eval_perplexity
FROM (SELECT run_id, epoch_no, if(phase = 'train', loss, NULL) AS train,
             if(phase = 'eval', loss, NULL) AS eval
      FROM current_steps)
GROUP BY 1, 2
