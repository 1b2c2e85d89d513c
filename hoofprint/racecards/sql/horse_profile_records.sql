-- One flat record per horse profile.
WITH lists AS (
    SELECT *, json_extract(state, '$.profile.previousTrainers[*]') AS trainers,
           json_extract(state, '$.profile.previousOwners[*]') AS owners,
           json_extract(state, '$.profile.medical[*]') AS events
    FROM profile_states
)
SELECT horse_id, profile, state ->> '$.profile.horseSex' AS sex,
       state ->> '$.profile.trainerLocation' AS trainer_location,
       (state ->> '$.profile.trainerLast14Days.runs')::INT AS trainer_14_runs,
       (state ->> '$.profile.trainerLast14Days.wins')::INT AS trainer_14_wins,
       [coalesce(cleaned(entry ->> 'trainerStyleName'), '') FOR entry IN trainers] AS prev_trainers,
       [(entry ->> 'trainerUid')::BIGINT FOR entry IN trainers] AS prev_trainer_ids,
       [string_split(entry ->> 'trainerChangeDate', 'T')[1] FOR entry IN trainers] AS prev_trainer_dates,
       [coalesce(cleaned(entry ->> 'ownerStyleName'), '') FOR entry IN owners] AS prev_owners,
       [(entry ->> 'ownerUid')::BIGINT FOR entry IN owners] AS prev_owner_ids,
       [string_split(entry ->> 'ownerChangeDate', 'T')[1] FOR entry IN owners] AS prev_owner_dates,
       [entry ->> 'medicalType' FOR entry IN events] AS medical_types,
       [string_split(entry ->> 'medicalDate', 'T')[1] FOR entry IN events] AS medical_dates
FROM lists
