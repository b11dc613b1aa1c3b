WITH elements AS (
    SELECT *, ['date', 'minute', 'label', 'high', 'low', 'open', 'close', 'average', 'volume',
        'notional', 'numberOfTrades'] AS wanted
    FROM ({{response_elements}})
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(element) || wanted)) AS field FROM elements
), typed AS (
    SELECT *, coalesce(lower(json_type(element, '/' || field)), 'missing') AS kind FROM fields
)
SELECT run_date, field,
    CASE WHEN kind = 'varchar' THEN 'string'
        WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END AS json_type,
    list_contains(wanted, field) AS expected,
    count(*) AS records, count(DISTINCT response_id) AS responses
FROM typed
GROUP BY ALL
