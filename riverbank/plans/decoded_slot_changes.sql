-- Decoded row changes of the replication-slot log, and the change rows of the two replicated tables.
-- Used as common table expressions by the DuckDB restatements in plans/cdc.py.
decoded_h AS (
  SELECT lsn, xid, regexp_extract(data, '(?s)^table (\S+): ([A-Za-z_]+):(?: (.*))?$', ['t', 'op', 'rest']) AS h
  FROM slot_changes WHERE starts_with(data, 'table ')
), decoded_e AS (
  SELECT lsn, xid, h.t AS table_name, h.op AS operacao,
         regexp_extract_all(coalesce(h.rest, ''), '("(?:[^"]|"")+"|\w+)\[(.+?)\]:(''(?:[^'']|'''')*''|\S+)', 1) AS names,
         regexp_extract_all(coalesce(h.rest, ''), '("(?:[^"]|"")+"|\w+)\[(.+?)\]:(''(?:[^'']|'''')*''|\S+)', 3) AS vals
  FROM decoded_h
), decoded_u AS (
  SELECT lsn, xid, table_name, operacao,
         list_transform(names, lambda n: CASE WHEN starts_with(n, '"') THEN replace(n[2:length(n)-1], '""', '"') ELSE n END) AS names,
         list_transform(vals, lambda v: CASE WHEN v = 'null' THEN NULL
                                             WHEN starts_with(v, '''') AND ends_with(v, '''') AND length(v) >= 2
                                             THEN replace(v[2:length(v)-1], '''''', '''') ELSE v END) AS vals
  FROM decoded_e
), decoded AS (
  SELECT lsn, CAST(('0x' || split_part(lsn, '/', 1)) AS BIGINT) * 4294967296
              + CAST(('0x' || split_part(lsn, '/', 2)) AS BIGINT) AS lsn_value,
         xid, table_name, operacao,
         map_from_entries(list_filter(list_zip(names, vals), lambda p, i: NOT list_contains(names[i + 1:], p[1]))) AS fields
  FROM decoded_u
), log_customers AS (
  SELECT fields['cliente_id'] AS cliente_id, fields['nome'] AS nome, fields['cidade'] AS cidade,
         fields['modificado_em'] AS modificado_em, operacao, lsn_value
  FROM decoded WHERE table_name = 'financeiro.clientes'
), log_transactions AS (
  SELECT fields['id'] AS id, fields['data_movimento'] AS data_movimento, fields['valor'] AS valor,
         fields['cliente_id'] AS cliente_id, fields['modificado_em'] AS modificado_em, operacao, lsn_value
  FROM decoded WHERE table_name = 'financeiro.movimentos_financeiros'
)
