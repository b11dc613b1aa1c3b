SELECT * FROM minute_bars
WHERE date BETWEEN DATE '2024-02-12' AND DATE '2024-02-16'
    AND minute >= '09:30:00' AND minute < '10:30:00'
