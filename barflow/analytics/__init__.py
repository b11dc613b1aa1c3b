"""Analytics on minute bars: rollups, indicators, risk, co-movement and approximate statistics."""
