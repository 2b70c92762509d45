-- Window count and the completed and total sums of the window table.
SELECT count(*)::BIGINT AS n_windows,
       coalesce(sum(n_completed), 0)::BIGINT AS sum_completed,
       coalesce(sum(n_total), 0)::BIGINT AS sum_total
FROM ({window_reliability}) w
