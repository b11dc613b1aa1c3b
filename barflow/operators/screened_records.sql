-- Each row of `records` with its typed `bar` and its `outcome`.
WITH numbers AS (
    SELECT *, list_transform(
        [high, low, "open", "close", average, volume, notional, numberoftrades],
        lambda v: CASE
            WHEN regexp_full_match(v, ' *[+-]?(?i:inf|infinity) *') THEN 'infinite'
            WHEN regexp_full_match(v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND regexp_matches(v, '^[^eE]*[1-9]') THEN trim(v, ' ')
            ELSE '0' END) AS n
    FROM records
), spelled_out AS (
    -- DuckDB checks the range of a number before it applies the exponent.
    SELECT *, list_transform(
        n, lambda v: if(v ILIKE '%e%', TRY_CAST(v AS DECIMAL(38, 16))::VARCHAR, v)) AS plain
    FROM numbers
), typed AS (
    SELECT *, struct_pack(
        ticker := ticker,
        date := CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[ T])')
            AND date NOT LIKE '0000%' THEN TRY_CAST(left(date, 10) AS DATE) END,
        minute := CASE WHEN regexp_full_match(minute, '[0-9]{1,2}:[0-9]{1,2}')
            THEN strftime(try_strptime(minute, '%H:%M'), '%H:%M:00') END,
        label := coalesce(label, '0'),
        high := TRY_CAST(plain[1] AS DECIMAL(10, 3)),
        low := TRY_CAST(plain[2] AS DECIMAL(10, 3)),
        open_price := TRY_CAST(plain[3] AS DECIMAL(10, 3)),
        close_price := TRY_CAST(plain[4] AS DECIMAL(10, 3)),
        average := TRY_CAST(plain[5] AS DECIMAL(10, 3)),
        volume := TRY_CAST(plain[6] AS DECIMAL(15, 1)),
        notional := TRY_CAST(plain[7] AS DECIMAL(20, 1)),
        numberoftrades := TRY_CAST(plain[8] AS DECIMAL(15, 1))) AS bar
    FROM spelled_out
)
SELECT * EXCLUDE (n, plain), CASE
    WHEN date IS NOT NULL AND bar.date IS NULL THEN 'bad_date'
    WHEN minute IS NOT NULL AND bar.minute IS NULL THEN 'bad_minute'
    WHEN list_distinct(n) = ['0'] THEN 'empty'
    WHEN ticker IS NULL OR date IS NULL OR minute IS NULL THEN 'null_key'
    WHEN length(ticker) > 10 OR length(label) > 10 THEN 'text_too_long'
    WHEN bar.high IS NULL OR bar.low IS NULL OR bar.open_price IS NULL OR bar.close_price IS NULL
        OR bar.average IS NULL OR bar.volume IS NULL OR bar.notional IS NULL
        OR bar.numberoftrades IS NULL THEN 'out_of_range'
    ELSE 'clean' END AS outcome
FROM typed
