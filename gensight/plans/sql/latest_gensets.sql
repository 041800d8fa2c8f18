-- Current record per generator set: greatest record time wins.
SELECT msgid, userid, insatll, city, size, type, time FROM gensets
QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST) = 1
