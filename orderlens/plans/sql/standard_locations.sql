-- Each spelling of a location with its rows and the most frequent spelling of the same place.
WITH spellings AS (
  SELECT location, count(*) AS row_count,
         trim(lower(replace(replace(replace(nfc_normalize(location), 'İ', 'i'), 'I', 'i'), 'ı', 'i')), ' ') AS place
  FROM order_rows WHERE location IS NOT NULL GROUP BY location)
SELECT location, first_value(location) OVER (PARTITION BY place ORDER BY row_count DESC, location) AS standard_location, row_count
FROM spellings
