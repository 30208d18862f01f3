SELECT * FROM salesfact
