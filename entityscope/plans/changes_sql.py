"""DuckDB statements that state what the change-feed jobs return (used by the tests)."""

from __future__ import annotations

from entityscope.plans.facts_sql import facts_cte

DEDUPE_CHANGES_SQL = """
select distinct on (seq) seq, id, lower(op) as op, entity, changed_at, received_at from store_changes
"""

_PROBLEMS = """
problems as (
  select seq, id,
    case when lower(op) is null or lower(op) not in ('upsert', 'delete') then 'unknown_op'
         when lower(op) = 'upsert' and (entity is null or entity = '') then 'missing_document'
         when lower(op) = 'upsert' and not (json_valid(entity) and json_type(entity) = 'OBJECT') then 'invalid_document'
         when json_valid(entity) and json_type(entity, '$.id') is not null and json_type(entity, '$.id') <> 'NULL'
              and (json_type(entity, '$.id') <> 'VARCHAR' or json_extract_string(entity, '$.id') <> id) then 'id_mismatch'
         when lower(op) = 'delete' and entity is not null then 'unexpected_document'
         when received_at < changed_at then 'time_order' end as problem
  from deduped
)
"""

CHANGES_CTE = "with deduped as (" + DEDUPE_CHANGES_SQL + ")," + _PROBLEMS + """,
valid as (select d.* from deduped d join problems p using (seq) where p.problem is null)
"""

VALIDATE_CHANGES_SQL = CHANGES_CTE + """
select seq, id, problem from problems where problem is not null
"""


def merged_store_sql(received_by: str | None = None) -> str:
    cond = f"where received_at <= timestamp '{received_by}'" if received_by else ""
    return f"""
taken as (select * from valid {cond}),
latest as (
  select id, arg_max(op, (changed_at, seq)) as op, arg_max(entity, (changed_at, seq)) as entity,
         max(changed_at) as changed_at
  from taken group by id
),
merged as (
  select id, dataset, entity, null::timestamp as updated_at from entity_store where id not in (select id from latest)
  union all
  select id, null::varchar, entity, changed_at from latest where op = 'upsert'
)
"""


APPLY_CHANGES_SQL = CHANGES_CTE + "," + merged_store_sql() + "select * from merged"
STORE_AS_KNOWN_AT_SQL = CHANGES_CTE + "," + merged_store_sql("2023-10-01 00:00:00") + "select * from merged"

ENTITY_VERSIONS_SQL = CHANGES_CTE + """
select id, seq, op, case when op = 'upsert' then entity end as entity, changed_at as valid_from,
       lead(changed_at) over (partition by id order by changed_at, seq) as valid_to,
       lead(changed_at) over (partition by id order by changed_at, seq) is null as is_current
from valid
"""

CHANGE_LATENESS_PROFILE_SQL = CHANGES_CTE + """,
l as (select received_at::date as day, epoch_us(received_at - changed_at) as us from deduped)
select day,
       case when us < 0 then 'negative' when us <= 600000000 then 'on_time' when us <= 3600000000 then 'minutes'
            when us <= 86400000000 then 'hours' else 'days' end as band,
       count(*)::bigint as changes, max(floor(us / 1000000))::bigint as max_lateness_seconds
from l group by 1, 2
"""

TARGET_CHANGE_ACTIVITY_SQL = CHANGES_CTE + """
select id, count(*)::bigint as changes, count(*) filter (where op = 'upsert')::bigint as upserts,
       count(*) filter (where op = 'delete')::bigint as deletes, min(changed_at) as first_changed,
       max(changed_at) as last_changed,
       count(*) filter (where epoch_us(received_at - changed_at) > 86400000000)::bigint as late
from deduped group by id
"""

SCOPE_CHANGES_SQL = facts_cte() + ", deduped as (" + DEDUPE_CHANGES_SQL + ")," + _PROBLEMS + """,
valid as (select d.* from deduped d join problems p using (seq) where p.problem is null),
""" + merged_store_sql() + "," + facts_cte("merged", "2", opening=False) + """,
before_keys as (select distinct sanction_id, entity_id from scoped),
after_keys as (select distinct sanction_id, entity_id from scoped2)
select sanction_id, entity_id, 'entered' as change from (select * from after_keys except select * from before_keys)
union all
select sanction_id, entity_id, 'left' from (select * from before_keys except select * from after_keys)
"""
