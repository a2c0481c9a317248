-- uses: admitted_events AS distinct_events
-- uses: time_feature_audit, sentinel_count, customer_demographic_features, offer_summary, offer_influence
FROM (
    SELECT COLUMNS(*)::BIGINT
    FROM time_feature_audit, sentinel_count,
         (SELECT count(*) AS events FROM distinct_events),
         (SELECT count(*) AS quarantined_events FROM stream_event_intake WHERE outcome <> 'accepted'),
         (
             SELECT count(*) AS customers, count(income_bucket) AS with_income_bucket,
                    count(age_group) AS with_age_group
             FROM customer_demographic_features
         ),
         (SELECT count(*) AS offers, coalesce(sum(COLUMNS('^total_')), 0) FROM offer_summary),
         (SELECT coalesce(sum(influenced_transactions), 0) AS influenced_transactions FROM offer_influence)
)
UNPIVOT INCLUDE NULLS (measure_value FOR measure_name IN (COLUMNS(*)))
