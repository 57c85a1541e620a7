SELECT * FROM registry WHERE row_no IN (SELECT row_no FROM entry WHERE NOT blank_inn)
