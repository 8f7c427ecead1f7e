SELECT column_name, test.spelling, base_form, test.n_rows AS n_test_rows,
       first(train.spelling ORDER BY train.n_rows DESC, train.spelling) AS train_spelling,
       'fail' AS status
FROM spellings test JOIN spellings train USING (column_name, base_form)
WHERE test.side = 'holdout' AND train.side = 'reference'
GROUP BY ALL HAVING bool_and(train.spelling <> test.spelling)
