-- Every declared runner's breeding, comments and surgery flags.
SELECT race_id, runner_no, runner ->> 'horseColourCode' AS colour, runner ->> 'countryOriginCode' AS horse_region,
       (runner ->> 'sireId')::BIGINT AS sire_id, runner ->> 'sireCountry' AS sire_region,
       (runner ->> 'damId')::BIGINT AS dam_id, runner ->> 'damCountry' AS dam_region,
       coalesce(cleaned(runner ->> 'damsireName'), '') AS damsire, (runner ->> 'damsireId')::BIGINT AS damsire_id,
       runner ->> 'damsireCountry' AS damsire_region, coalesce(cleaned(runner ->> 'breederName'), '') AS breeder,
       (runner ->> 'breederUid')::BIGINT AS breeder_id, (runner ->> 'ownerUid')::BIGINT AS owner_id,
       runner ->> 'trainerRtf' AS trainer_rtf, runner ->> 'diomed' AS comment_text, runner ->> 'spotlight' AS spotlight,
       runner ->> 'silkImagePath' AS silk_path, (runner ->> 'geldingFirstTime')::BOOLEAN IS TRUE AS gelding_first_time,
       (runner ->> 'windSurgeryFirstTime')::BOOLEAN IS TRUE AS wind_surgery_first,
       (runner ->> 'windSurgerySecondTime')::BOOLEAN IS TRUE AS wind_surgery_second
FROM runner_feed_entries
