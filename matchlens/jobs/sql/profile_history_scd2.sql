WITH source_changes AS (SELECT * FROM profile_changes)
SELECT * FROM ${history_of_changes}
