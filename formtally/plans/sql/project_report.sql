SELECT hash AS "ОрганизацияСсылка", name AS "ОрганизацияНазвание", inn AS "ОрганизацияИНН",
       year AS "Год", quarter AS "Период", metric AS "Показатель", value::DOUBLE AS "Значение"
FROM observed
