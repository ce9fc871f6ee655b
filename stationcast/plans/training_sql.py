"""DuckDB SQL equivalent of the loss history query."""

LOSS_HISTORY = """
SELECT run_id, epoch, epoch / 50 AS progress, count(*) AS batches, avg(loss) AS mean_loss
FROM (SELECT DISTINCT * FROM batch_losses)
WHERE epoch % 10 = 0 AND loss IS NOT NULL GROUP BY run_id, epoch"""
