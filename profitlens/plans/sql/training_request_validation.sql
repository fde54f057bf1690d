WITH norm AS (
    SELECT request_id,
        lower(trim(model_kind)) AS model_kind,
        lower(trim(target)) AS target,
        list_transform(features, lambda x: lower(trim(x))) AS features,
        coalesce(seed, 42)::BIGINT AS seed,
        coalesce(test_fraction, 0.2)::DOUBLE AS test_fraction,
        num_trees
    FROM training_requests
),
checked AS (
    SELECT *,
        CASE
            WHEN model_kind IS NULL OR model_kind NOT IN ('linear', 'forest') THEN 'unknown_model'
            WHEN target IS NULL THEN 'no_target'
            WHEN target NOT IN ('sales', 'quantity', 'discount', 'profit', 'order_year', 'shipping_days',
                                'te_ship_mode', 'te_segment', 'te_region') THEN 'bad_target'
            WHEN len(features) = 0 THEN 'no_features'
            WHEN list_bool_or(list_transform(features, lambda x: x IS NULL OR x NOT IN ('sales', 'quantity', 'discount', 'profit',
                 'order_year', 'shipping_days', 'te_ship_mode', 'te_segment', 'te_region'))) THEN 'bad_feature'
            WHEN len(list_distinct(features)) < len(features) THEN 'repeated_feature'
            WHEN list_contains(features, target) THEN 'target_in_features'
            WHEN NOT (test_fraction > 0 AND test_fraction < 1) THEN 'bad_test_fraction'
        END AS reason
    FROM norm
)
SELECT request_id, reason IS NULL AS valid, reason, model_kind, target, features, seed, test_fraction,
    CASE WHEN model_kind = 'forest' THEN coalesce(num_trees, 200) END::INTEGER AS num_trees
FROM checked
