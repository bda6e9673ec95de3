"""DuckDB statements that state what the profiling jobs return (used by the tests)."""

from __future__ import annotations

from entityscope.plans.facts_sql import parse_ts, strict_list, strict_string

OBJECTS_CTE = """
with objs as (
  select row_number() over () as rid, id, dataset, entity, first_seen, last_seen,
         case when json_type(entity, '$.schema') = 'VARCHAR' then json_extract_string(entity, '$.schema') end as schema,
         case when json_type(entity, '$.caption') = 'VARCHAR' then json_extract_string(entity, '$.caption') end as caption
  from entity_store where json_valid(entity) and json_type(entity) = 'OBJECT'
),
members as (
  select rid, id, dataset, schema, k as property, json_extract(entity, '$.properties."' || k || '"') as v
  from (select *, unnest(json_keys(entity, '$.properties')) as k from objs where json_type(entity, '$.properties') = 'OBJECT')
),
member_shapes as (
  select *, json_type(v) as t,
         json_type(v) = 'ARRAY' and json_array_length(v) > 0
           and list_bool_and(list_transform(json_extract(v, '$[*]'), lambda e: json_type(e) = 'VARCHAR')) as is_list
  from members
)
"""

QUARANTINE_DOCUMENTS_SQL = """
select * from (
  select id, dataset, entity,
         case when entity is null then 'null'
              when regexp_matches(entity, '^[ \\t\\n\\r\\f]*$') then 'empty'
              when not json_valid(entity) then 'invalid_json'
              when json_type(entity) <> 'OBJECT' then 'not_object'
              when json_type(entity, '$.schema') is distinct from 'VARCHAR' then 'no_schema' end as problem
  from entity_store
) where problem is not null
"""

PARSE_DOCUMENTS_SQL = OBJECTS_CTE + """
select o.id, o.dataset, o.schema, o.caption,
       coalesce((select list_sort(list(m.property)) from member_shapes m where m.rid = o.rid and m.is_list), []::varchar[]) as properties,
       o.first_seen, o.last_seen
from objs o
"""

PROPERTY_SHAPE_VIOLATIONS_SQL = OBJECTS_CTE + """
select id, dataset, schema, property,
       case when t = 'VARCHAR' then 'string' when t = 'BOOLEAN' then 'boolean' when t = 'NULL' then 'null'
            when t = 'OBJECT' then 'object' when t = 'ARRAY' then 'array' else 'number' end as kind
from member_shapes
where not (is_list or (t = 'ARRAY' and json_array_length(v) = 0))
"""

PROPERTY_STATEMENTS_SQL = OBJECTS_CTE + """,
items as (
  select id, dataset, schema, property, i, json_extract(v, '$[' || i || ']') as e
  from (select *, unnest(range(json_array_length(v)::bigint)) as i from member_shapes where t = 'ARRAY')
)
select id, dataset, schema, property, i::int as position, json_extract_string(e, '$') as value
from items where json_type(e) = 'VARCHAR'
"""

SCHEMA_PROFILE_SQL = OBJECTS_CTE + """,
per_id as (select schema, id, count(*) as n from objs group by 1, 2)
select p.schema, sum(n)::bigint as rows, count(*)::bigint as ids, count(*) filter (where n > 1)::bigint as repeated_ids,
       (select count(distinct dataset) from objs o where o.schema is not distinct from p.schema)::bigint as datasets
from per_id p group by p.schema
"""

PROPERTY_COVERAGE_SQL = OBJECTS_CTE + """,
totals as (select schema, count(*) as n from objs group by 1)
select m.schema, m.property, count(*) filter (where is_list)::bigint as documents,
       coalesce(sum(case when is_list then json_array_length(v) end), 0)::bigint as "values",
       (count(*) filter (where is_list) / any_value(t.n))::double as share
from member_shapes m join totals t on m.schema is not distinct from t.schema
group by m.schema, m.property
"""

REPEATED_IDS_SQL = """
select id, count(*)::bigint as rows, count(distinct dataset)::bigint as datasets,
       (count(distinct entity) + max(case when entity is null then 1 else 0 end))::bigint as documents,
       (count(*) - (select count(*) from (select distinct dataset, entity, first_seen, last_seen from entity_store s2 where s2.id = s.id)))::bigint as exact_repeats
from entity_store s group by id having count(*) > 1
"""

_SANCTION_DOCS = f"""
sanction_docs as (
  select id, dataset, entity, {strict_list('entity')} as ref,
         {strict_list('listingDate')} as listingdate, {strict_list('startDate')} as startdate, {strict_list('date')} as date
  from entity_store
  where json_valid(entity) and json_type(entity) = 'OBJECT' and {strict_string('schema')} = 'Sanction'
)
"""

DANGLING_REFERENCES_SQL = "with " + _SANCTION_DOCS + """
select id as sanction_id, dataset, ref[1] as reference from sanction_docs
where ref is null or ref[1] not in (select id from entity_store where id is not null)
"""

def _date_items(prop: str) -> str:
    return (
        f"select '{prop}' as property, json_extract_string(e, '$') as value from ("
        f"select unnest(cast(json_extract(entity, '$.properties.{prop}[*]') as json[])) as e from sanction_docs "
        f"where json_type(entity, '$.properties.{prop}') = 'ARRAY') where json_type(e) = 'VARCHAR'"
    )


_DATE_VALUES = ",\ndate_values as (\n  " + "\n  union all\n  ".join(
    _date_items(p) for p in ("listingDate", "startDate", "date", "endDate")
) + "\n)\n"

DATE_FORMAT_PROFILE_SQL = "with " + _SANCTION_DOCS + _DATE_VALUES + f"""
select property,
       case when value = '' then 'empty'
            when regexp_matches(value, '^[0-9]{{4}}$') then 'year'
            when regexp_matches(value, '^[0-9]{{4}}-[0-9]{{2}}$') then 'month'
            when regexp_matches(value, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') then 'day'
            when regexp_matches(value, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?$') then 'datetime'
            when regexp_matches(value, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') then 'offset'
            else 'other' end as form,
       count(*)::bigint as "values",
       count(*) filter (where {parse_ts('value')} is not null)::bigint as parseable
from date_values group by 1, 2
"""

UNPARSEABLE_START_DATES_SQL = "with " + _SANCTION_DOCS + f"""
select * from (
  select id as sanction_id, dataset,
         case when listingdate is not null then 'listingDate' when startdate is not null then 'startDate'
              when date is not null then 'date' end as property,
         coalesce(list_min(listingdate), list_min(startdate), list_min(date)) as value
  from sanction_docs
) where value is not null and {parse_ts('value')} is null
"""

STORE_FRESHNESS_SQL = """
select dataset, count(*)::bigint as rows,
       count(*) filter (where last_seen is null or last_seen < timestamp '2024-01-20 00:00:00' - interval 30 day)::bigint as stale,
       max(last_seen) as newest_seen, min(first_seen) as oldest_first_seen,
       count(*) filter (where first_seen > timestamp '2024-01-20 00:00:00' or last_seen > timestamp '2024-01-20 00:00:00')::bigint as future
from entity_store group by 1
"""
