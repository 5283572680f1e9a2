SELECT as_at_month, occupation_group, english_score, partner_skills_score, regional_study,
       count(DISTINCT eoi_id) AS eoi_count
FROM eoi_records
GROUP BY ALL
