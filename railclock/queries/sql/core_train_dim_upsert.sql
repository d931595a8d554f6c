SELECT *, count(*) OVER (PARTITION BY train_id, load_date) AS n_candidates
FROM staged_train_dim
QUALIFY row_number() OVER (PARTITION BY train_id
ORDER BY load_date DESC, from_loc DESC NULLS LAST, to_loc DESC NULLS LAST) = 1
