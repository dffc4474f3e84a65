SELECT DATE '2025-05-01' + i::INTEGER AS day FROM range(396) AS days(i)
