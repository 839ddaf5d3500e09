"""DuckDB SQL that states independently what many queries return.

Each constant is a complete query over the input tables registered as views
under their own names (org_register, soort_codes, programme_register,
geocoded_addresses, provider_replies, register_changes).  Tests run it in
DuckDB and compare the result with the Spark query of the same name;
:data:`ORACLES` maps query names to their SQL.

Shared pieces (white-space set, date parsing, the clean register and the
sector tables) are written once as SQL fragments below.
"""

from __future__ import annotations

from schoolgrid.functions.text import WHITESPACE

AS_OF = "DATE '2025-01-21'"
OPEN_FROM = "DATE '2262-04-12'"

# The white-space set as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def dmy(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
            f"AND NOT ends_with({x}, '-0000') THEN try_strptime({x}, '%d-%m-%Y')::DATE END)")


def ymd(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"AND NOT starts_with({x}, '0000') THEN try_strptime({x}, '%Y-%m-%d')::DATE END)")


def open_end(x: str) -> str:
    return f"(CASE WHEN {x} < {OPEN_FROM} THEN {x} END)"


def build_address() -> str:
    parts = [strip(f"coalesce({c}, '')") for c in ("naam_straat_vest", "nr_huis_vest", "nr_huis_toev_vest")]
    return " || ' ' || ".join(parts)


def clean_postcode(x: str) -> str:
    return f"replace(upper({strip(f'coalesce({x}, {chr(39)}{chr(39)})')}), ' ', '')"


def std_key(x: str) -> str:
    k = f"lower(coalesce({x}, ''))"
    k = f"regexp_replace({k}, '{WS_CLASS}+', ' ', 'g')"
    k = f"regexp_replace({k}, 'straat|str\\.|str', 'straat', 'g')"
    k = f"regexp_replace({k}, 'nummer|nr\\.|nr', 'nr', 'g')"
    k = f"regexp_replace({k}, '[^\\p{{L}}\\p{{N}}_{WS_CLASS[1:-1]}]', '', 'g')"
    return strip(k)


def blank(x: str) -> str:
    return f"coalesce({strip(x)} = '', true)"


CLEAN = f"""
clean AS (
  SELECT r.line_no, r.nr_administratie, r.code_functie, r.code_soort,
         coalesce(b.sector_clean, '') AS education_sector,
         coalesce(b.institution_type, '') AS institution_type,
         r.naam_volledig, {build_address()} AS full_address,
         {clean_postcode('r.postcode_vest')} AS postcode_vest,
         r.naam_plaats_vest, r.provincie_vest,
         {dmy('r.dt_in_bedrijf')} AS dt_in_bedrijf,
         {open_end(dmy('r.dt_uit_bedrijf'))} AS dt_uit_bedrijf,
         r.code_stand_record
  FROM org_register r LEFT JOIN soort_codes b ON r.code_soort = b.code
),
clean2 AS (
  SELECT *, (dt_uit_bedrijf IS NULL OR dt_uit_bedrijf > {AS_OF}) AS is_active FROM clean
)"""

TAGGED = f"""{CLEAN},
tagged AS (
  SELECT c.line_no, c.nr_administratie, c.code_functie, c.code_soort, b.sector_split AS education_sector,
         c.institution_type, c.naam_volledig, c.full_address, c.postcode_vest, c.naam_plaats_vest,
         c.provincie_vest, c.dt_in_bedrijf, c.dt_uit_bedrijf, c.is_active, c.code_stand_record,
         replace(lower(c.postcode_vest), ' ', '') AS postcode_cleaned,
         c.code_soort AS location_type, c.code_functie AS function_type,
         CASE WHEN c.is_active THEN 'Active' ELSE 'Historical' END AS temporal_status
  FROM clean2 c JOIN soort_codes b ON c.code_soort = b.code
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY education_sector, full_address, postcode_cleaned
                               ORDER BY dt_in_bedrijf DESC NULLS LAST, dt_uit_bedrijf ASC NULLS LAST,
                                        line_no) AS recency_rank,
            count(*) OVER (PARTITION BY education_sector, full_address, postcode_cleaned) AS group_rows
  FROM tagged
),
locs AS (SELECT * EXCLUDE (recency_rank, group_rows) FROM ranked WHERE recency_rank = 1)"""

LIFE = f"""{TAGGED},
life AS (
  SELECT l.*,
         round(datediff('day', l.dt_in_bedrijf, coalesce(l.dt_uit_bedrijf, {AS_OF})) / 365.25, 1)
           AS years_of_operation,
         (floor(year(l.dt_in_bedrijf) / 10) * 10)::INTEGER::VARCHAR || 's' AS decade_opened,
         (floor(year(l.dt_uit_bedrijf) / 10) * 10)::INTEGER::VARCHAR || 's' AS decade_closed,
         coalesce(b.facility_type, 'Other') AS facility_type,
         CASE WHEN l.dt_uit_bedrijf IS NULL OR l.dt_uit_bedrijf > {AS_OF} THEN 'Active' ELSE 'Closed' END
           AS location_status,
         CASE WHEN l.dt_in_bedrijf IS NOT NULL THEN strftime(l.dt_in_bedrijf, '%Y-%m-%d') || ' to ' ||
           coalesce(strftime(l.dt_uit_bedrijf, '%Y-%m-%d'), 'Present') END AS operation_period
  FROM locs l LEFT JOIN soort_codes b ON l.code_soort = b.code AND l.education_sector = b.sector_split
)"""

COUNT_RECORDS = """
SELECT count(*)::BIGINT AS register_rows,
       count(b.code)::BIGINT AS recognised_rows,
       count(*) FILTER (WHERE b.is_location)::BIGINT AS location_code_rows,
       count(*) FILTER (WHERE b.code IS NULL)::BIGINT AS unknown_code_rows
FROM org_register r LEFT JOIN soort_codes b ON r.code_soort = b.code
"""

CODE_VALUE_COUNTS = """
SELECT code_soort, count(*)::BIGINT AS rows FROM org_register WHERE code_soort IS NOT NULL GROUP BY 1
"""

DISTINCT_CODES = "SELECT DISTINCT code_soort FROM org_register"

UNKNOWN_CODE_COUNTS = """
SELECT r.code_soort, count(*)::BIGINT AS rows
FROM org_register r LEFT JOIN soort_codes b ON r.code_soort = b.code
WHERE b.code IS NULL GROUP BY 1
"""

MISSING_KEY_FIELDS = f"""
SELECT 'nr_administratie' AS column_name, count(*) FILTER (WHERE {blank('nr_administratie')})::BIGINT AS missing
FROM org_register
UNION ALL
SELECT 'code_soort', count(*) FILTER (WHERE {blank('code_soort')})::BIGINT FROM org_register
UNION ALL
SELECT 'postcode_vest', count(*) FILTER (WHERE {blank('postcode_vest')})::BIGINT FROM org_register
"""

SHORT_ADDRESSES = f"SELECT line_no, {build_address()} AS full_address FROM org_register"

FALLBACK_ADDRESSES = f"""
SELECT line_no, {strip("coalesce(naam_straat_vest, '') || ' ' || coalesce(nr_huis_vest, '') || ' ' || "
                       "coalesce(nr_huis_toev_vest, '')")} AS full_address
FROM org_register
"""

CLEAN_POSTCODES = f"SELECT line_no, {clean_postcode('postcode_vest')} AS postcode_vest FROM org_register"

POSTCODE_KEYS = "SELECT line_no, replace(lower(coalesce(postcode_vest, '')), ' ', '') AS postcode_cleaned FROM org_register"

ADDRESS_KEYS = f"SELECT line_no, {std_key(build_address())} AS address_key FROM org_register"

DMY_DATES = f"""
SELECT line_no, {dmy('dt_in_bedrijf')} AS dt_in_bedrijf, {dmy('dt_uit_bedrijf')} AS dt_uit_bedrijf,
       {dmy('dt_begin_record')} AS dt_begin_record, {dmy('dt_einde_record')} AS dt_einde_record
FROM org_register
"""

INFERRED_DATES = f"""
SELECT line_no,
  coalesce({dmy('dt_in_bedrijf')}, {ymd('dt_in_bedrijf')}) AS dt_in_bedrijf,
  coalesce({dmy('dt_uit_bedrijf')}, {ymd('dt_uit_bedrijf')}) AS dt_uit_bedrijf,
  coalesce({dmy('dt_begin_record')}, {ymd('dt_begin_record')}) AS dt_begin_record,
  coalesce({dmy('dt_einde_record')}, {ymd('dt_einde_record')}) AS dt_einde_record
FROM org_register
"""

AUDIT_DECADE_BUCKETS = f"""
SELECT line_no,
  coalesce((floor(year({dmy('dt_in_bedrijf')}) / 10) * 10)::INTEGER, -1) AS decade_opened,
  coalesce((floor(year({dmy('dt_uit_bedrijf')}) / 10) * 10)::INTEGER, -1) AS decade_closed
FROM org_register
"""

ACTIVE_FLAGS = f"""
SELECT line_no, ({open_end(dmy('dt_uit_bedrijf'))} IS NULL OR {dmy('dt_uit_bedrijf')} > {AS_OF}) AS is_active
FROM org_register
"""

TEMPORAL_STATUSES = f"""
SELECT line_no, CASE WHEN {open_end(dmy('dt_uit_bedrijf'))} IS NULL OR {dmy('dt_uit_bedrijf')} > {AS_OF}
                     THEN 'Active' ELSE 'Historical' END AS temporal_status
FROM org_register
"""


def _invalid(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} <> '' AND {dmy(x)} IS NULL)"


LOCATION_STATUSES = f"""
SELECT line_no,
  CASE WHEN {_invalid('dt_in_bedrijf')} OR {_invalid('dt_uit_bedrijf')} THEN 'Unknown'
       WHEN {open_end(dmy('dt_uit_bedrijf'))} IS NULL OR {dmy('dt_uit_bedrijf')} > {AS_OF} THEN 'Active'
       ELSE 'Closed' END AS location_status
FROM org_register
"""

AUDIT_STATUSES = """
SELECT line_no, CASE WHEN dt_uit_bedrijf IS NOT NULL AND dt_uit_bedrijf <> '' THEN 'Historical' ELSE 'Active' END
  AS audit_status
FROM org_register
"""

CLEANING_CLASSES = """
SELECT r.line_no, r.code_soort, coalesce(b.sector_clean, '') AS education_sector,
       coalesce(b.institution_type, '') AS institution_type
FROM org_register r LEFT JOIN soort_codes b ON r.code_soort = b.code
"""

VOCATIONAL_CODE_ROWS = """
SELECT r.line_no, r.code_soort FROM org_register r
WHERE r.code_soort IN (SELECT code FROM soort_codes WHERE sector_split = 'vocational')
"""

SPLIT_TAGS = """
SELECT r.line_no, b.sector_split AS education_sector, r.code_soort AS location_type, r.code_functie AS function_type
FROM org_register r JOIN soort_codes b ON r.code_soort = b.code
"""

AUDIT_SECTOR_PAIRS = """
SELECT r.line_no, s.audit_sector, r.code_soort
FROM org_register r JOIN (SELECT code, unnest(audit_sectors) AS audit_sector FROM soort_codes) s
  ON r.code_soort = s.code
"""

CLEAN_FACILITY_LABELS = f"""
WITH {CLEAN.strip()}
SELECT c.line_no, c.education_sector, coalesce(b.facility_type, 'Other') AS facility_type
FROM clean c LEFT JOIN soort_codes b ON c.code_soort = b.code AND c.education_sector = b.sector_split
"""

SECTOR_ACTIVITY_SIZES = f"""
WITH {CLEAN.strip()}
SELECT education_sector, is_active, count(*)::BIGINT AS rows FROM clean2 GROUP BY 1, 2
"""

SECTOR_CODE_FUNCTION_COUNTS = f"""
WITH {CLEAN.strip()}
SELECT education_sector, code_soort, code_functie, count(*)::BIGINT AS rows
FROM clean WHERE education_sector <> '' AND code_functie IS NOT NULL GROUP BY 1, 2, 3
"""

PROGRAMME_SECTOR_CASE = """CASE onderwijssector WHEN 'PO' THEN 'primary' WHEN 'SO' THEN 'primary'
  WHEN 'VO' THEN 'secondary' WHEN 'MBO' THEN 'vocational' WHEN 'VE' THEN 'vocational'
  WHEN 'HO' THEN 'higher' END"""

PROGRAMME_SECTOR_MAPPING = f"""
SELECT onderwijssector, {PROGRAMME_SECTOR_CASE} AS education_sector, count(*)::BIGINT AS rows
FROM programme_register GROUP BY 1, 2
"""

PROGRAMME_EDUCATION_TYPES = f"""
SELECT opleidingscode, onderwijssector, soort_opleiding_mbo, onderwijstype,
       CASE WHEN ({PROGRAMME_SECTOR_CASE}) = 'vocational' THEN soort_opleiding_mbo ELSE onderwijstype END
         AS education_type
FROM programme_register
"""

PROGRAMME_SECTOR_CROSSTAB = f"""
WITH p AS (SELECT onderwijssector, {PROGRAMME_SECTOR_CASE} AS education_sector FROM programme_register),
     f AS (SELECT * FROM p WHERE onderwijssector IS NOT NULL AND education_sector IS NOT NULL),
     a AS (SELECT DISTINCT onderwijssector FROM f), b AS (SELECT DISTINCT education_sector FROM f)
SELECT a.onderwijssector, b.education_sector,
       (SELECT count(*) FROM f WHERE f.onderwijssector = a.onderwijssector
                                AND f.education_sector = b.education_sector)::BIGINT AS rows
FROM a, b
"""

SECTOR_LOCATIONS = f"""
WITH {TAGGED.strip()}
SELECT * FROM locs
"""

RECENCY_RANKS = f"""
WITH {TAGGED.strip()}
SELECT line_no, education_sector, recency_rank::INTEGER AS recency_rank FROM ranked
"""

KEPT_PER_ADDRESS = f"""
WITH {TAGGED.strip()}
SELECT education_sector, full_address, postcode_cleaned, line_no AS kept_line_no, group_rows::BIGINT AS group_rows
FROM ranked WHERE recency_rank = 1
"""

ROWS_REMOVED_PER_SECTOR = f"""
WITH {TAGGED.strip()}
SELECT education_sector, count(*)::BIGINT AS rows_in, count(*) FILTER (WHERE recency_rank = 1)::BIGINT AS rows_out,
       (count(*) - count(*) FILTER (WHERE recency_rank = 1))::BIGINT AS removed
FROM ranked GROUP BY 1
"""

DUPLICATE_ADDRESS_GROUPS = f"""
WITH {TAGGED.strip()},
g AS (SELECT education_sector, full_address, postcode_cleaned, count(*) AS n FROM tagged GROUP BY 1, 2, 3)
SELECT education_sector, count(*) FILTER (WHERE n >= 2)::BIGINT AS duplicate_groups,
       coalesce(sum(n) FILTER (WHERE n >= 2), 0)::BIGINT AS records_involved,
       coalesce(sum(n - 1) FILTER (WHERE n >= 2), 0)::BIGINT AS records_removed
FROM g GROUP BY 1
"""

ADDRESS_COMPLETENESS = f"""
WITH {TAGGED.strip()}
SELECT education_sector,
       count(*) FILTER (WHERE NOT {blank('full_address')} AND NOT {blank('postcode_vest')})::BIGINT AS complete,
       count(*) FILTER (WHERE {blank('full_address')} OR {blank('postcode_vest')})::BIGINT AS incomplete
FROM locs GROUP BY 1
"""

LOCATION_YEARS = f"WITH {LIFE.strip()} SELECT line_no, years_of_operation FROM life"

LOCATION_DECADES = f"WITH {LIFE.strip()} SELECT line_no, decade_opened, decade_closed FROM life"

LOCATION_PERIODS = f"WITH {LIFE.strip()} SELECT line_no, operation_period FROM life"

LOCATION_LIFETIMES = f"""
WITH {LIFE.strip()}
SELECT line_no, education_sector, years_of_operation, decade_opened, decade_closed, facility_type,
       location_status, operation_period
FROM life
"""

MEAN_YEARS_PER_SECTOR = f"""
WITH {LIFE.strip()}
SELECT education_sector, round(avg(years_of_operation), 1) AS mean_years FROM life GROUP BY 1
"""

SECTOR_STATUS_LIFETIMES = f"""
WITH {LIFE.strip()}
SELECT education_sector, location_status, count(*)::BIGINT AS locations,
       round(avg(years_of_operation), 1) AS mean_years
FROM life GROUP BY 1, 2
"""

FACILITY_FREQUENCY_RANKS = f"""
WITH {LIFE.strip()},
c AS (SELECT education_sector, facility_type, count(*)::BIGINT AS rows FROM life GROUP BY 1, 2)
SELECT education_sector, facility_type, rows,
       row_number() OVER (PARTITION BY education_sector ORDER BY rows DESC, facility_type)::INTEGER AS rank
FROM c
"""

COORDINATE_LOOKUP = f"""
SELECT education_sector, postcode, {std_key('full_address')} AS address_key,
       min(geo_id) AS first_geo_id,
       arg_max({{'lat': latitude, 'lon': longitude}}, geo_id).lat AS latitude,
       arg_max({{'lat': latitude, 'lon': longitude}}, geo_id).lon AS longitude
FROM geocoded_addresses GROUP BY 1, 2, 3
"""

EXACT_MATCHES = f"""
WITH {TAGGED.strip()},
lk AS ({COORDINATE_LOOKUP}),
k AS (SELECT line_no, education_sector, postcode_vest, {std_key('full_address')} AS address_key
      FROM locs WHERE education_sector <> 'primary')
SELECT k.line_no, lk.address_key IS NOT NULL AS matched, lk.first_geo_id AS matched_geo_id,
       lk.latitude, lk.longitude
FROM k LEFT JOIN lk ON k.education_sector = lk.education_sector AND k.postcode_vest = lk.postcode
                   AND k.address_key = lk.address_key AND k.address_key <> ''
"""

PROVIDER_RESULTS = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY reply_id) AS call_no FROM provider_replies
),
f AS (SELECT * FROM c WHERE call_no <= 3),
e AS (SELECT query, min(call_no) FILTER (WHERE outcome IN ('ok', 'error')) AS end_call, count(*) AS calls
      FROM f GROUP BY 1)
SELECT e.query,
       coalesce(e.end_call, e.calls)::INTEGER AS calls_used,
       CASE WHEN e.end_call IS NOT NULL THEN t.outcome WHEN e.calls >= 3 THEN 'exhausted' ELSE 'incomplete' END
         AS outcome,
       CASE WHEN t.outcome = 'ok' THEN t.latitude END AS latitude,
       CASE WHEN t.outcome = 'ok' THEN t.longitude END AS longitude
FROM e LEFT JOIN f t ON t.query = e.query AND t.call_no = e.end_call
"""

LATE_CHANGE_FLAGS = """
WITH d AS (SELECT DISTINCT change_id, extract_ts FROM register_changes),
m AS (SELECT change_id, extract_ts,
             max(extract_ts) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM d)
SELECT change_id, extract_ts, coalesce(extract_ts < prev_max, false) AS is_late,
       CASE WHEN extract_ts < prev_max THEN (epoch_us(prev_max) - epoch_us(extract_ts))::DOUBLE / 1000000.0 ELSE 0.0 END
         AS lateness_seconds
FROM m
"""

LONELY_INSTITUTIONS = """
WITH inst AS (
  SELECT DISTINCT b.sector_split AS sector, r.nr_administratie
  FROM org_register r JOIN soort_codes b ON r.code_soort = b.code AND NOT b.is_location
),
locs AS (
  SELECT DISTINCT r.nr_administratie FROM org_register r JOIN soort_codes b ON r.code_soort = b.code AND b.is_location
)
SELECT sector, count(*)::BIGINT AS institutions
FROM inst WHERE NOT EXISTS (SELECT 1 FROM locs WHERE locs.nr_administratie IS NOT DISTINCT FROM inst.nr_administratie)
GROUP BY 1 HAVING count(*) > 0
"""

ORGANIZATION_SUMMARY = f"""
WITH {CLEAN.strip()}
SELECT 'total' AS section, NULL::VARCHAR AS sector, NULL::VARCHAR AS key1, NULL::VARCHAR AS key2,
       count(*)::BIGINT AS value FROM clean2
UNION ALL SELECT 'by_sector', education_sector, NULL, NULL, count(*) FROM clean2 GROUP BY 2
UNION ALL SELECT 'by_sector_activity', education_sector, CASE WHEN is_active THEN 'true' ELSE 'false' END, NULL,
                 count(*) FROM clean2 GROUP BY 2, 3
UNION ALL SELECT 'missing', NULL, 'nr_administratie', NULL, count(*) FILTER (WHERE {blank('nr_administratie')})
          FROM clean2
UNION ALL SELECT 'missing', NULL, 'code_soort', NULL, count(*) FILTER (WHERE {blank('code_soort')}) FROM clean2
UNION ALL SELECT 'missing', NULL, 'postcode_vest', NULL, count(*) FILTER (WHERE {blank('postcode_vest')}) FROM clean2
"""

SECTOR_SUMMARY = f"""
WITH {TAGGED.strip()}
SELECT 'location_type' AS section, education_sector AS sector, location_type AS key1, NULL::VARCHAR AS key2,
       count(*)::BIGINT AS value FROM locs GROUP BY 2, 3
UNION ALL SELECT 'function_type', education_sector, function_type, NULL, count(*) FROM locs
          WHERE function_type IS NOT NULL GROUP BY 2, 3
UNION ALL SELECT 'temporal_status', education_sector, temporal_status, NULL, count(*) FROM locs GROUP BY 2, 3
"""

GEOCODE_OUTCOME_COUNTS = f"""
WITH r AS ({PROVIDER_RESULTS})
SELECT outcome, count(*)::BIGINT AS queries, sum(calls_used)::BIGINT AS calls FROM r GROUP BY 1
"""

REPEATED_PROGRAMME_ROWS = """
SELECT opleidingscode, onderwijssector, onderwijstype, soort_opleiding_mbo, naam, omschrijving, begindatum,
       einddatum, datum_laatste_wijziging, niveau, leerweg, count(*)::BIGINT AS occurrences
FROM programme_register
GROUP BY ALL HAVING count(*) > 1
"""

QUARANTINE_REASON_COUNTS = f"""
WITH d AS (SELECT DISTINCT * FROM register_changes),
r AS (SELECT CASE WHEN {blank('nr_administratie')} THEN 'missing institution id'
                  WHEN {_invalid('dt_in_bedrijf')} THEN 'invalid opening date' END AS reject_reason FROM d)
SELECT reject_reason, count(*)::BIGINT AS changes FROM r WHERE reject_reason IS NOT NULL GROUP BY 1
"""

CLEAN_REGISTER = f"""
WITH {CLEAN.strip()}
SELECT line_no, nr_administratie, code_functie, code_soort, education_sector, institution_type, naam_volledig,
       full_address, postcode_vest, naam_plaats_vest, provincie_vest, dt_in_bedrijf, dt_uit_bedrijf, is_active,
       code_stand_record
FROM clean2
"""

CLEAN_PROGRAMME_CTE = f"""
cp AS (
  SELECT onderwijssector, {PROGRAMME_SECTOR_CASE} AS education_sector, onderwijstype, soort_opleiding_mbo,
         opleidingscode, naam, omschrijving, {dmy('begindatum')} AS begindatum,
         {open_end(dmy('einddatum'))} AS einddatum, niveau, leerweg
  FROM programme_register
),
cp2 AS (
  SELECT onderwijssector, education_sector,
         CASE WHEN education_sector = 'vocational' THEN soort_opleiding_mbo ELSE onderwijstype END AS education_type,
         onderwijstype, opleidingscode, naam, omschrijving, begindatum, einddatum,
         (einddatum IS NULL OR einddatum > {AS_OF}) AS is_active, niveau, leerweg
  FROM cp
)"""

CLEAN_PROGRAMME_TABLE = f"WITH {CLEAN_PROGRAMME_CTE.strip()} SELECT * FROM cp2"

PROGRAMME_SUMMARY = f"""
WITH {CLEAN_PROGRAMME_CTE.strip()}
SELECT 'total' AS section, NULL::VARCHAR AS sector, NULL::VARCHAR AS key1, NULL::VARCHAR AS key2,
       count(*)::BIGINT AS value FROM cp2
UNION ALL SELECT 'by_sector', education_sector, NULL, NULL, count(*) FROM cp2
          WHERE education_sector IS NOT NULL GROUP BY 2
UNION ALL SELECT 'by_sector_activity', education_sector, CASE WHEN is_active THEN 'true' ELSE 'false' END, NULL,
                 count(*) FROM cp2 WHERE education_sector IS NOT NULL GROUP BY 2, 3
UNION ALL SELECT 'by_sector_type', education_sector, education_type, NULL, count(*) FROM cp2
          WHERE education_sector IS NOT NULL AND education_type IS NOT NULL GROUP BY 2, 3
"""


def geocode_query_sql(alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    parts = [f"coalesce({a}{c}, '')" for c in ("full_address", "postcode_vest", "naam_plaats_vest", "provincie_vest")]
    return " || ', ' || ".join(parts) + " || ', Netherlands'"


REGISTER_GEOCODE_QUERIES = f"""
WITH {CLEAN.strip()}
SELECT line_no, {geocode_query_sql()} AS geocode_query FROM clean2
"""

GAZETTEER_COORDINATES = f"""
WITH {TAGGED.strip()},
g AS (
  SELECT {std_key('geocode_query')} AS k,
         arg_max({{'geo_id': geo_id, 'lat': latitude, 'lon': longitude}}, geo_id) AS best
  FROM geocoded_addresses GROUP BY 1
),
q AS (SELECT line_no, {std_key(geocode_query_sql())} AS k FROM locs WHERE education_sector <> 'primary')
SELECT q.line_no, g.best.lat AS latitude, g.best.lon AS longitude, g.best.geo_id AS matched_geo_id
FROM q LEFT JOIN g ON q.k = g.k AND g.k <> ''
"""

SERVICE_GEOCODED_LOCATIONS = f"""
WITH {TAGGED.strip()},
res AS ({PROVIDER_RESULTS}),
q AS (SELECT line_no, education_sector, full_address, postcode_vest, {geocode_query_sql()} AS geocode_query
      FROM locs WHERE education_sector <> 'primary')
SELECT q.line_no, q.education_sector, q.full_address, q.postcode_vest, q.geocode_query, res.latitude, res.longitude
FROM q LEFT JOIN res ON q.geocode_query = res.query
"""

PRIMARY_EXPORT_POINTS = f"""
WITH {LIFE.strip()}
SELECT nr_administratie, code_functie, code_soort, naam_volledig, full_address, postcode_vest, naam_plaats_vest,
       provincie_vest, location_status, facility_type, years_of_operation, decade_opened, decade_closed,
       operation_period, dt_in_bedrijf, dt_uit_bedrijf
FROM life WHERE education_sector = 'primary'
"""

ACCEPTED_CHANGES_CTE = f"""
feed AS (SELECT DISTINCT * FROM register_changes),
accepted AS (
  SELECT * FROM feed WHERE NOT {blank('nr_administratie')} AND NOT {_invalid('dt_in_bedrijf')}
)"""

ACCEPTED_CHANGES = f"WITH {ACCEPTED_CHANGES_CTE.strip()} SELECT * FROM accepted"

DAILY_CHANGES = f"""
WITH {ACCEPTED_CHANGES_CTE.strip()},
late AS ({LATE_CHANGE_FLAGS})
SELECT (DATE '1970-01-01' + (epoch_us(l.extract_ts) // 86400000000)::INTEGER) AS extract_day,
       count(*)::BIGINT AS changes,
       count(*) FILTER (WHERE a.change_id IS NOT NULL)::BIGINT AS accepted,
       count(*) FILTER (WHERE l.is_late)::BIGINT AS late
FROM late l LEFT JOIN (SELECT DISTINCT change_id FROM accepted) a ON l.change_id = a.change_id
GROUP BY 1
"""

_CHANGE_ADDRESS = " || ' ' || ".join(
    strip(f"coalesce(a.{c}, '')") for c in ("naam_straat_vest", "nr_huis_vest", "nr_huis_toev_vest"))

MERGED_CTE = f"""{TAGGED},
{ACCEPTED_CHANGES_CTE.strip()},
change_rows AS (
  SELECT NULL::BIGINT AS line_no, a.nr_administratie, a.code_functie, a.code_soort,
         b.sector_split AS education_sector, b.institution_type, a.naam_volledig,
         {_CHANGE_ADDRESS} AS full_address,
         {clean_postcode('a.postcode_vest')} AS postcode_vest, a.naam_plaats_vest, a.provincie_vest,
         {dmy('a.dt_in_bedrijf')} AS dt_in_bedrijf, {open_end(dmy('a.dt_uit_bedrijf'))} AS dt_uit_bedrijf,
         a.code_stand_record, a.change_id
  FROM accepted a JOIN soort_codes b ON a.code_soort = b.code
),
change_tagged AS (
  SELECT line_no, nr_administratie, code_functie, code_soort, education_sector, institution_type, naam_volledig,
         full_address, postcode_vest, naam_plaats_vest, provincie_vest, dt_in_bedrijf, dt_uit_bedrijf,
         (dt_uit_bedrijf IS NULL OR dt_uit_bedrijf > {AS_OF}) AS is_active, code_stand_record,
         replace(lower(postcode_vest), ' ', '') AS postcode_cleaned, code_soort AS location_type,
         code_functie AS function_type,
         CASE WHEN dt_uit_bedrijf IS NULL OR dt_uit_bedrijf > {AS_OF} THEN 'Active' ELSE 'Historical' END
           AS temporal_status,
         change_id
  FROM change_rows
),
both_rows AS (
  SELECT *, NULL::BIGINT AS change_id FROM tagged
  UNION ALL SELECT * FROM change_tagged
),
merged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY education_sector, full_address, postcode_cleaned
                                 ORDER BY dt_in_bedrijf DESC NULLS LAST, dt_uit_bedrijf ASC NULLS LAST,
                                          line_no ASC NULLS LAST, change_id ASC NULLS LAST) AS rn
    FROM both_rows) WHERE rn = 1
)"""

MERGED_SECTOR_TABLES = f"WITH {MERGED_CTE.strip()} SELECT * FROM merged"

NEW_ADDRESS_GEOCODES = f"""
WITH {MERGED_CTE.strip()},
res AS ({PROVIDER_RESULTS}),
new_keys AS (
  SELECT m.* FROM merged m
  WHERE m.education_sector <> 'primary' AND NOT EXISTS (
    SELECT 1 FROM locs l WHERE l.education_sector = m.education_sector AND l.full_address = m.full_address
                           AND l.postcode_cleaned = m.postcode_cleaned)
)
SELECT n.education_sector, n.full_address, n.postcode_cleaned, {geocode_query_sql('n')} AS geocode_query,
       res.latitude, res.longitude
FROM new_keys n LEFT JOIN res ON {geocode_query_sql('n')} = res.query
"""


def dense(cells: str) -> str:
    """Zero-fill cells (section, sector, key1, key2, value) per section and sector."""
    return f"""
cells AS ({cells}),
d1 AS (SELECT DISTINCT section, sector, key1 FROM cells),
d2 AS (SELECT DISTINCT section, sector, key2 FROM cells),
filled AS (
  SELECT d1.section, d1.sector, d1.key1, d2.key2, coalesce(c.value, 0)::BIGINT AS value
  FROM d1 JOIN d2 ON d1.section = d2.section AND d1.sector IS NOT DISTINCT FROM d2.sector
  LEFT JOIN cells c ON c.section = d1.section AND c.sector IS NOT DISTINCT FROM d1.sector
                   AND c.key1 = d1.key1 AND c.key2 = d2.key2
)"""


_MEMBERSHIP = """
m AS (
  SELECT r.*, s.audit_sector FROM org_register r
  JOIN (SELECT code, unnest(audit_sectors) AS audit_sector FROM soort_codes) s ON r.code_soort = s.code
)"""

_AUDIT_CODE_CELLS = """
  SELECT 'code_by_function' AS section, audit_sector AS sector, code_soort AS key1, code_functie AS key2,
         count(*) AS value FROM m WHERE code_functie IS NOT NULL GROUP BY 2, 3, 4
  UNION ALL
  SELECT 'code_by_status', audit_sector, code_soort,
         CASE WHEN dt_uit_bedrijf IS NOT NULL AND dt_uit_bedrijf <> '' THEN 'Historical' ELSE 'Active' END,
         count(*) FROM m GROUP BY 2, 3, 4
  UNION ALL
  SELECT 'code_by_province', audit_sector, code_soort, provincie_vest, count(*) FROM m
  WHERE provincie_vest IS NOT NULL GROUP BY 2, 3, 4"""

AUDIT_CODE_COUNTS = f"""
WITH {_MEMBERSHIP.strip()},
{dense(_AUDIT_CODE_CELLS).strip()}
SELECT * FROM filled
UNION ALL SELECT 'total', audit_sector, NULL, NULL, count(*)::BIGINT FROM m GROUP BY 2
"""

_AUDIT_DECADE_CELLS = """
  SELECT 'opened' AS section, NULL::VARCHAR AS sector, opened AS key1, code_soort AS key2, count(*) AS value
  FROM r GROUP BY 3, 4
  UNION ALL SELECT 'closed', NULL, closed, code_soort, count(*) FROM r GROUP BY 3, 4"""

AUDIT_DECADE_COUNTS = f"""
WITH r AS (
  SELECT code_soort,
         coalesce((floor(year({dmy('dt_in_bedrijf')}) / 10) * 10)::INTEGER, -1)::VARCHAR AS opened,
         coalesce((floor(year({dmy('dt_uit_bedrijf')}) / 10) * 10)::INTEGER, -1)::VARCHAR AS closed
  FROM org_register WHERE code_soort IS NOT NULL
),
{dense(_AUDIT_DECADE_CELLS).strip()}
SELECT * FROM filled
"""

AUDIT_RELATIONSHIP_COUNTS = f"""
WITH sectors AS (SELECT unnest(['primary', 'secondary', 'vocational', 'higher']) AS sector),
inst AS (
  SELECT b.sector_split AS sector, count(*) AS n FROM org_register r
  JOIN soort_codes b ON r.code_soort = b.code AND NOT b.is_location GROUP BY 1
),
loc_codes AS (SELECT code FROM soort_codes WHERE is_location),
per_code AS (
  SELECT c.code, count(r.code_soort) AS n FROM loc_codes c LEFT JOIN org_register r ON r.code_soort = c.code
  GROUP BY 1
),
lonely AS ({LONELY_INSTITUTIONS})
SELECT 'institutions' AS section, s.sector, NULL::VARCHAR AS key1, NULL::VARCHAR AS key2,
       coalesce(i.n, 0)::BIGINT AS value
FROM sectors s LEFT JOIN inst i ON s.sector = i.sector
UNION ALL SELECT 'location_rows', s.sector, p.code, NULL, p.n::BIGINT FROM sectors s, per_code p
UNION ALL SELECT 'without_locations', sector, NULL, NULL, institutions FROM lonely
"""

AUDIT_REPORT = f"""
WITH a AS ({AUDIT_CODE_COUNTS}), b AS ({AUDIT_RELATIONSHIP_COUNTS}), c AS ({AUDIT_DECADE_COUNTS})
SELECT * FROM a UNION ALL SELECT * FROM b UNION ALL SELECT * FROM c
"""

CLEAN_REGISTER_LAYOUT = f"""
WITH {CLEAN.strip()}
SELECT nr_administratie, code_functie, code_soort, education_sector, institution_type, naam_volledig,
       full_address, postcode_vest, naam_plaats_vest, provincie_vest, dt_in_bedrijf, dt_uit_bedrijf, is_active,
       code_stand_record
FROM clean2
"""

VOCATIONAL_SECTOR_TABLE = f"""
WITH {TAGGED.strip()}
SELECT * FROM locs WHERE education_sector = 'vocational'
"""

ORACLES: dict[str, str] = {
    "count_records": COUNT_RECORDS,
    "value_counts": CODE_VALUE_COUNTS,
    "distinct_values": DISTINCT_CODES,
    "unknown_codes": UNKNOWN_CODE_COUNTS,
    "null_profile": MISSING_KEY_FIELDS,
    "build_address": SHORT_ADDRESSES,
    "build_address_fallback": FALLBACK_ADDRESSES,
    "clean_postcode": CLEAN_POSTCODES,
    "postcode_key": POSTCODE_KEYS,
    "standardize_address": ADDRESS_KEYS,
    "parse_dates_dmy": DMY_DATES,
    "parse_dates_inferred": INFERRED_DATES,
    "decade_bucket": AUDIT_DECADE_BUCKETS,
    "is_active": ACTIVE_FLAGS,
    "temporal_status": TEMPORAL_STATUSES,
    "location_status": LOCATION_STATUSES,
    "audit_status": AUDIT_STATUSES,
    "classify_organizations": CLEANING_CLASSES,
    "filter_by_codes": VOCATIONAL_CODE_ROWS,
    "tag_sector_locations": SPLIT_TAGS,
    "audit_membership": AUDIT_SECTOR_PAIRS,
    "facility_type": CLEAN_FACILITY_LABELS,
    "group_sizes": SECTOR_ACTIVITY_SIZES,
    "code_distribution": SECTOR_CODE_FUNCTION_COUNTS,
    "map_programme_sector": PROGRAMME_SECTOR_MAPPING,
    "programme_type": PROGRAMME_EDUCATION_TYPES,
    "crosstab": PROGRAMME_SECTOR_CROSSTAB,
    "sector_locations": SECTOR_LOCATIONS,
    "sort_by_recency": RECENCY_RANKS,
    "latest_per_address": KEPT_PER_ADDRESS,
    "duplicates_removed": ROWS_REMOVED_PER_SECTOR,
    "duplicate_addresses": DUPLICATE_ADDRESS_GROUPS,
    "address_quality": ADDRESS_COMPLETENESS,
    "years_of_operation": LOCATION_YEARS,
    "decade_label": LOCATION_DECADES,
    "operation_period": LOCATION_PERIODS,
    "lifetime_fields": LOCATION_LIFETIMES,
    "mean_operation_years": MEAN_YEARS_PER_SECTOR,
    "sector_status_lifetimes": SECTOR_STATUS_LIFETIMES,
    "ordered_distribution": FACILITY_FREQUENCY_RANKS,
    "coordinate_lookup": COORDINATE_LOOKUP,
    "match_exact": EXACT_MATCHES,
    "geocode_with_provider": PROVIDER_RESULTS,
    "late_changes": LATE_CHANGE_FLAGS,
    "institutions_without_locations": LONELY_INSTITUTIONS,
    "organization_summary": ORGANIZATION_SUMMARY,
    "sector_summary": SECTOR_SUMMARY,
    "geocode_outcomes": GEOCODE_OUTCOME_COUNTS,
    "programme_duplicates": REPEATED_PROGRAMME_ROWS,
    "quarantine_reasons": QUARANTINE_REASON_COUNTS,
    "clean_organizations": CLEAN_REGISTER,
    "clean_programmes": CLEAN_PROGRAMME_TABLE,
    "programme_summary": PROGRAMME_SUMMARY,
    "geocode_query": REGISTER_GEOCODE_QUERIES,
    "geocode_gazetteer": GAZETTEER_COORDINATES,
    "geocode_locations": SERVICE_GEOCODED_LOCATIONS,
    "export_gis_points": PRIMARY_EXPORT_POINTS,
    "ingest_register_changes": ACCEPTED_CHANGES,
    "daily_change_counts": DAILY_CHANGES,
    "incremental_sector_locations": MERGED_SECTOR_TABLES,
    "upsert_sector_locations": MERGED_SECTOR_TABLES,
    "stream_geocode_new_addresses": NEW_ADDRESS_GEOCODES,
    "audit_codes": AUDIT_CODE_COUNTS,
    "audit_decades": AUDIT_DECADE_COUNTS,
    "audit_relationships": AUDIT_RELATIONSHIP_COUNTS,
    "audit_register": AUDIT_REPORT,
    "project_organizations": CLEAN_REGISTER_LAYOUT,
    "project_programmes": CLEAN_PROGRAMME_TABLE,
    "sink_csv": CLEAN_REGISTER,
    "sink_by_sector": SECTOR_LOCATIONS,
    "scan_stage_table": VOCATIONAL_SECTOR_TABLE,
}
