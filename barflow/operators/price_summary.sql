-- Aggregates for the open, high, low and close of a group of bars.
arg_min(open_price, minute) FILTER (WHERE open_price > 0) AS open_price,
max(high) FILTER (WHERE high > 0) AS high,
min(low) FILTER (WHERE low > 0) AS low,
arg_max(close_price, minute) FILTER (WHERE close_price > 0) AS close_price
