WITH counts AS (
    SELECT period, nominated_state, occupation, count(DISTINCT eoi_id) AS eoi_count
    FROM ${dated_records}
    WHERE nominated_state <> '' AND occupation <> ''
    GROUP BY ALL
)
SELECT period, nominated_state,
       row_number() OVER (PARTITION BY period, nominated_state ORDER BY eoi_count DESC, occupation)::INT AS occupation_rank,
       occupation, eoi_count
FROM counts
QUALIFY occupation_rank <= 10
