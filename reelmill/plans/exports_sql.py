"""DuckDB SQL equivalents of the export jobs."""

from reelmill.operators.decode_sql import RECORDS_CTES, for_each_table
from reelmill.schema import SPECS, TIME, Field

CSV_FILE_AUDIT = f"""
WITH {RECORDS_CTES},
declared AS ({for_each_table("SELECT '{table}' AS table_name, split('{columns}', ', ') AS names")}),
verdicts AS (
    {for_each_table("SELECT export_id, table_name, record_no, reason FROM exported_{table}")}),
audits AS (
    SELECT h.export_id, h.table_name,
           len(list_filter(names, lambda n: n NOT IN h.header)) AS missing_columns,
           len(list_filter(h.header, lambda n: n NOT IN names)) AS extra_columns,
           count(*) FILTER (record_text = '') AS empty_records,
           count(*) FILTER (record_text != '') AS data_records,
           count(*) FILTER (record_text != '' AND len(fields) < len(h.header)) AS short_records,
           count(*) FILTER (record_text != '' AND len(fields) > len(h.header)) AS long_records,
           count(reason) AS invalid_records
    FROM headers h JOIN declared USING (table_name)
    LEFT JOIN body_records USING (export_id, table_name)
    LEFT JOIN verdicts USING (export_id, table_name, record_no)
    GROUP BY h.export_id, h.table_name, h.header, names)
SELECT export_id, table_name, missing_columns IS NOT NULL AS present,
       audits.* EXCLUDE (export_id, table_name)
FROM (SELECT DISTINCT export_id, d.table_name FROM csv_records, declared d)
LEFT JOIN audits USING (export_id, table_name)"""

ORDERED_PUBLISH_CHUNKS = f"""
WITH {RECORDS_CTES}
SELECT *, row_number() OVER (
    PARTITION BY export_id, table_name, chunk_no ORDER BY record_no) AS chunk_position
FROM (SELECT export_id, table_name, record_no,
             (ntile(8) OVER (
                 PARTITION BY export_id, table_name ORDER BY record_no))::int AS chunk_no
      FROM data_records)"""

REPUBLISH_STAMPED_RENTALS = """
SELECT 'rental' AS topic, rental_id, json_object(
    'rental_id', concat(rental_id),
    'rental_date', concat(strftime(rental_date, '%Y-%m-%d %H:%M:%S')),
    'inventory_id', concat(inventory_id),
    'customer_id', concat(customer_id),
    'return_date', concat(strftime(return_date, '%Y-%m-%d %H:%M:%S')),
    'staff_id', concat(staff_id),
    'last_update', concat(strftime(last_update, '%Y-%m-%d %H:%M:%S')),
    'created_at', '03/04/2025, 15:06:07')::varchar AS payload
FROM rental"""


def _csv_field_sql(field: Field) -> str:
    value = (
        f"strftime({field.name}, '%Y-%m-%d %H:%M:%S')"
        if field.type == TIME
        else field.name
    )
    quoted = f"""'"' || replace(concat({value}), '"', '""') || '"'"""
    return rf"""if(regexp_matches(concat({value}), '[,"\r\n]'), {quoted}, concat({value}))"""


EXPORT_TABLES_TO_CSV = "\nUNION ALL\n".join(f"""SELECT '{spec.name}' AS table_name,
               concat_ws(',', {", ".join(map(_csv_field_sql, spec.fields))}) AS record_text
        FROM {spec.name}""" for spec in SPECS)
