-- Current gensets with the owner's cleaned name, lower-cased mail, phone and city name.
WITH gen AS (
  SELECT * FROM gensets QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST) = 1
), own AS (
  SELECT * FROM owners QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST) = 1
), p AS (
  SELECT DISTINCT properties.id AS amcahrtid, properties.name AS name, properties.NAME_ENG AS name_eng,
         properties.TYPE AS type, properties.TYPE_ENG AS type_eng
  FROM city_features
), city AS (
  SELECT CAST(row_number() OVER (ORDER BY amcahrtid COLLATE "binary" NULLS FIRST, name COLLATE "binary" NULLS FIRST,
                                 name_eng COLLATE "binary" NULLS FIRST, type COLLATE "binary" NULLS FIRST,
                                 type_eng COLLATE "binary" NULLS FIRST) - 1 AS SMALLINT) AS id, name
  FROM p
)
SELECT gen.msgid AS rpi, gen.userid, gen.city, city.name AS city_name,
       regexp_replace(regexp_replace(own.name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS owner_name,
       lower(regexp_replace(own.mail, '^\s+|\s+$', '', 'g')) AS owner_mail,
       own.phone AS owner_phone
FROM gen LEFT JOIN own ON own.msgid = gen.userid LEFT JOIN city ON city.id = gen.city
