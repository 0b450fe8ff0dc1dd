-- Header of each delivery compared with the expected sales columns.
WITH e AS (SELECT ['sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt',
                   'sls_sales', 'sls_quantity', 'sls_price'] AS exp),
h AS (SELECT file_path, arrived_at,
             list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ','), lambda x: lower(trim(x, ' '))) AS header_columns
      FROM landing_lines WHERE line_no = 1),
m AS (SELECT h.*, list_filter(e.exp, lambda x: NOT list_contains(h.header_columns, x)) AS missing,
             list_filter(h.header_columns, lambda x: NOT list_contains(e.exp, x)) AS unexpected, e.exp
      FROM h, e)
SELECT file_path, arrived_at, header_columns, missing, unexpected,
       len(missing) = 0 AND len(unexpected) = 0 AND header_columns <> exp AS order_differs,
       header_columns = exp AS matches_expected
FROM m
