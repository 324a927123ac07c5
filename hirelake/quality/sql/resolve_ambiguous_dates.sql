WITH readings AS (
    SELECT DISTINCT event_id, application_id, {trim: event_date} AS raw_date, {order: maps_to} AS step,
           {day_first: event_date} AS dmy, {month_first: event_date} AS mdy,
           if(dmy <> mdy, NULL, {mixed: event_date}) AS certain
    FROM bronze_stage_events
    LEFT JOIN name_aliases ON kind = 'stage' AND spelling = {fold: to_stage}
), bounded AS (
    SELECT e.*, greatest(
               if({day_first: application_date} <> {month_first: application_date}, NULL, {mixed: application_date}),
               (SELECT max(certain) FROM readings p WHERE p.application_id = e.application_id AND p.step < e.step)
           ) AS lower_bound,
           (SELECT min(certain) FROM readings p WHERE p.application_id = e.application_id AND p.step > e.step)
               AS upper_bound
    FROM readings e
    LEFT JOIN bronze_applications USING (application_id)
    WHERE dmy <> mdy
), fitted AS (
    SELECT *, dmy BETWEEN coalesce(lower_bound, dmy) AND coalesce(upper_bound, dmy) AS dmy_fits,
              mdy BETWEEN coalesce(lower_bound, mdy) AND coalesce(upper_bound, mdy) AS mdy_fits
    FROM bounded
)
SELECT event_id, application_id, raw_date, lower_bound, upper_bound,
       if(dmy_fits = mdy_fits, NULL, if(dmy_fits, dmy, mdy)) AS event_date,
       if(dmy_fits = mdy_fits, 'DATE_AMBIGUOUS', if(dmy_fits, 'DAY_FIRST', 'MONTH_FIRST')) AS resolution
FROM fitted
