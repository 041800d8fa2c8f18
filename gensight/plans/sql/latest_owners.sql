-- Current record per owner: greatest record time wins.
SELECT msgid, generator_id, name, city, adress, company, phone, mail, sex, type, time FROM owners
QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST) = 1
