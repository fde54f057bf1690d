{encode}
SELECT * FROM enc
