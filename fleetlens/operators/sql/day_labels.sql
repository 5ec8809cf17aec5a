-- Calendar labels for dates(report_date), which the enclosing statement defines.
SELECT report_date, year(report_date)::INT AS "year", month(report_date)::INT AS "month",
       day(report_date)::INT AS "day",
       strftime(report_date, '%U')::INT - strftime(date_trunc('month', report_date), '%U')::INT + 1 AS week_num,
       if(dayname(report_date) = 'Sunday', 'SUNDAYS', 'OTHER DAYS') AS is_sunday,
       strftime(report_date, '%b') || '- wk:' || week_num AS week_desc
FROM dates
