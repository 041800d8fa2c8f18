-- City rows from region features with dense ids in ascending order of the five texts.
WITH p AS (
  SELECT DISTINCT properties.id AS amcahrtid, properties.name AS name, properties.NAME_ENG AS name_eng,
         properties.TYPE AS type, properties.TYPE_ENG AS type_eng
  FROM city_features
)
SELECT CAST(row_number() OVER (ORDER BY amcahrtid COLLATE "binary" NULLS FIRST, name COLLATE "binary" NULLS FIRST,
                               name_eng COLLATE "binary" NULLS FIRST, type COLLATE "binary" NULLS FIRST,
                               type_eng COLLATE "binary" NULLS FIRST) - 1 AS SMALLINT) AS id,
       amcahrtid, name, name_eng, type, type_eng
FROM p
