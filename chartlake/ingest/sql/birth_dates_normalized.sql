WITH trimmed AS (SELECT *, trim(birth, ' ') AS t FROM delivered_patients WHERE source_system <> 'clinic'),
readings AS (
    SELECT *, [if(year(day) >= 1, strftime(day, '%Y-%m-%d'), NULL) FOR day IN [
        if(regexp_full_match(t, '\d{4}-\d\d-\d\d'), try_strptime(t, '%Y-%m-%d'), NULL),
        if(regexp_full_match(t, '\d\d/\d\d/\d{4}'), try_strptime(t, '%d/%m/%Y'), NULL),
        if(regexp_full_match(t, '\d{4}/\d\d/\d\d'), try_strptime(t, '%Y/%m/%d'), NULL),
        if(regexp_full_match(t, '\d\d/\d\d/\d{4}'), try_strptime(t, '%m/%d/%Y'), NULL)]] AS days
    FROM trimmed
), winners AS (
    SELECT source_system, [count(days[1]), count(days[2]), count(days[3]), count(days[4])] AS votes,
           if(list_max(votes) > 0, list_position(votes, list_max(votes)), NULL) AS winner
    FROM readings GROUP BY source_system
)
SELECT source_system, line_no, ['yyyy-MM-dd', 'dd/MM/yyyy', 'yyyy/MM/dd', 'MM/dd/yyyy'][winner] AS date_format,
       if(winner IS NULL, birth, days[winner]) AS birth_text
FROM readings JOIN winners USING (source_system)
