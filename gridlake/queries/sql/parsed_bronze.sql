-- Every bronze row typed, with flags for junk and for validity under the strict rules.
WITH split AS (
    SELECT *,
           regexp_extract(
               trim(datetime, ' '),
               '^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T]([01]?\d|2[0-3]):([0-5]\d)'
                   || '(?::([0-5]\d)(?:\.(\d+))?)?(?:Z|[+-]\d\d:\d\d)?)?)?)?$',
               ['y', 'm', 'd', 'h', 'mi', 's', 'f']) AS t,
           [CASE WHEN v NOT IN ('', 'nan', 'NULL') THEN v END FOR v IN [
               generation_mw, demand_mw, load_shedding, gas, liquid_fuel, coal, hydro, solar, wind,
               india_bheramara_hvdc, india_tripura, india_adani, nepal]] AS texts
    FROM raw_readings
), typed AS (
    SELECT *,
           try_cast(nullif(nullif(t.y, ''), '0000') || '-' || coalesce(nullif(t.m, ''), '1')
               || '-' || coalesce(nullif(t.d, ''), '1') || ' ' || lpad(t.h, 2, '0')
               || ':' || lpad(t.mi, 2, '0') || ':' || lpad(t.s, 2, '0')
               || '.' || rpad(t.f, 6, '0') AS TIMESTAMP) AS parsed,
           [CASE WHEN regexp_full_match(
                    v, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *')
                 THEN try_cast(v AS DOUBLE) END FOR v IN texts] AS n
    FROM split
)
SELECT seq, batch_id, grid_id, received_at, datetime AS time_text, parsed AS datetime,
       n[1] AS generation_mw, n[2] AS demand_mw, n[3] AS load_shedding, n[4] AS gas,
       n[5] AS liquid_fuel, n[6] AS coal, n[7] AS hydro, n[8] AS solar, n[9] AS wind,
       n[10] AS india_bheramara_hvdc, n[11] AS india_tripura, n[12] AS india_adani,
       n[13] AS nepal, remarks,
       list_count(n) < list_count(texts) AS is_junk,
       parsed IS NOT NULL AND NOT is_junk AS is_usable,
       is_usable AND regexp_matches(time_text, '^\d{4}-\d\d-\d\d') AND list_count(n[1:3]) = 3
           AND list_bool_and([regexp_full_match(v, ' *[+-]?\d+ *')
                                  AND try_cast(v AS INTEGER) IS NOT NULL
                              FOR v IN texts[2:7] || texts[10:11] IF v IS NOT NULL]) AS is_valid
FROM typed
