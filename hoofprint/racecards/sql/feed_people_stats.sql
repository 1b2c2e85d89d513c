-- The feed's record of each jockey and trainer in each race, by segment.
SELECT * RENAME (id AS person_id) FROM feed_stat_segments WHERE role != 'horse'
