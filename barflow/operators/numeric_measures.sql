-- A record's eight measures as a list of doubles, with null for junk.
list_transform(
    [high, low, "open", "close", average, volume, notional, numberoftrades],
    lambda v: CASE WHEN regexp_full_match(
        v, ' *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *'
    ) THEN TRY_CAST(trim(v, ' ') AS DOUBLE) END)
