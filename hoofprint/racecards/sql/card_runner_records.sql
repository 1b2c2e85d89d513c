-- Every declared runner's identity, form, ratings, connections and equipment.
SELECT race_id, runner_no, (runner ->> 'horseUid')::BIGINT AS horse_id,
       coalesce(cleaned(runner ->> 'horseName'), '') AS name, (runner ->> 'startNumber')::INT AS number,
       nullif((runner ->> 'draw')::INT, 0) AS draw, (runner ->> 'horseAge')::INT AS age,
       runner ->> 'horseSexCode' AS sex_code, as_date(split_part(runner ->> 'horseDateOfBirth', 'T', 1)) AS dob,
       reverse(coalesce(array_to_string(runner ->> '$.figuresCalculated[*].formFigure', ''), '')) AS form,
       nullif((runner ->> 'rpPostmark')::INT, 0) AS rpr, nullif((runner ->> 'rpTopspeed')::INT, 0) AS ts,
       nullif((runner ->> 'officialRatingToday')::INT, 0) AS ofr, (runner ->> 'daysSinceLastRun')::INT AS last_run,
       coalesce(cleaned(runner ->> 'jockeyName'), '') AS jockey, (runner ->> 'jockeyUid')::BIGINT AS jockey_id,
       (runner ->> 'weightAllowanceLbs')::INT AS claim, (runner ->> 'weightAllowanceLbs')::INT AS jockey_allowance,
       coalesce(cleaned(runner ->> 'trainerStylename'), '') AS trainer, (runner ->> 'trainerId')::BIGINT AS trainer_id,
       coalesce(cleaned(runner ->> 'ownerName'), '') AS owner, coalesce(cleaned(runner ->> 'sireName'), '') AS sire,
       coalesce(cleaned(runner ->> 'damName'), '') AS dam, (runner ->> 'weightCarriedLbs')::INT AS lbs,
       runner ->> 'rpHorseHeadGearCode' AS headgear, (runner ->> 'firstTime')::BOOLEAN IS TRUE AS headgear_first,
       (runner ->> 'nonRunner')::BOOLEAN IS TRUE AS non_runner, (runner ->> 'irishReserve')::BOOLEAN IS TRUE AS reserve,
       'https://silks.example/svg/' || (runner ->> 'silkImagePath') || '.svg' AS silk_url
FROM runner_feed_entries
