-- Each run with the records of its block that have a similar name.
SELECT * FROM name_similarities WHERE shift_minutes = 0 AND similarity >= 0.77
