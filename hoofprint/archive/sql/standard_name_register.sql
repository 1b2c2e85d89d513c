-- One standard name for each id of a horse, jockey, trainer or owner.
WITH named_runs AS (
    SELECT race_date, horse_id, sire_id, dam_id, damsire_id, jockey_id, trainer_id, owner_id,
           people.* EXCLUDE (capture_id, line_no), breeding.* EXCLUDE (capture_id, line_no)
    FROM runs JOIN runner_names AS people USING (capture_id, line_no)
    JOIN runner_pedigrees AS breeding USING (capture_id, line_no)
), mentioned AS (
    SELECT 'horse' AS role, horse_id AS entity_id, horse AS spelling, 0 AS abridged, race_date FROM named_runs
    UNION ALL SELECT 'horse', sire_id, sire, 0, race_date FROM named_runs
    UNION ALL SELECT 'horse', dam_id, dam, 0, race_date FROM named_runs
    UNION ALL SELECT 'horse', damsire_id, damsire, 1, race_date FROM named_runs
    UNION ALL SELECT 'jockey', jockey_id, jockey, 0, race_date FROM named_runs
    UNION ALL SELECT 'trainer', trainer_id, trainer, 0, race_date FROM named_runs
    UNION ALL SELECT 'owner', owner_id, owner, 0, race_date FROM named_runs
), counted AS (
    SELECT role, entity_id, spelling, count(*) AS uses FROM mentioned WHERE spelling IS NOT NULL
    GROUP BY role, entity_id, spelling, abridged QUALIFY abridged = min(abridged) OVER (PARTITION BY role, entity_id)
), ranked AS (
    SELECT role, entity_id, list(spelling ORDER BY uses DESC, spelling) AS spellings FROM counted GROUP BY ALL
), entities AS (
    SELECT role, entity_id, count(*) AS mentions, min(race_date) AS first_date, max(race_date) AS last_date
    FROM mentioned WHERE entity_id IS NOT NULL GROUP BY ALL
)
SELECT role, entity_id, spellings[1] AS name, coalesce(list_sort(spellings[2:]), []) AS other_names, mentions,
       first_date, last_date, greatest(count(spellings[1]) OVER (PARTITION BY role, spellings[1]) - 1, 0) AS namesakes
FROM entities LEFT JOIN ranked USING (role, entity_id)
