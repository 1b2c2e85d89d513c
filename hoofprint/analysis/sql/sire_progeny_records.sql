-- The record of each sire's and damsire's offspring.
SELECT relation, ancestor_id, count(*) AS runs, count(*) FILTER (WHERE won) AS wins, count(DISTINCT horse_id) AS horses,
       count(DISTINCT horse_id) FILTER (WHERE won) AS winners, count(pattern) FILTER (WHERE won) AS pattern_wins,
       coalesce(sum(prize), 0) AS prize, avg(dist_f) FILTER (WHERE won) AS mean_win_furlongs,
       first(horse_id ORDER BY rpr DESC, horse_id) FILTER (WHERE rpr IS NOT NULL AND horse_id IS NOT NULL)
           AS best_horse_id
FROM (SELECT *, unnest(['sire', 'damsire']) AS relation, unnest([sire_id, damsire_id]) AS ancestor_id FROM typed_runs)
WHERE ancestor_id IS NOT NULL GROUP BY relation, ancestor_id
