-- Landed data lines parsed by their own delivery's header.
WITH h AS (SELECT file_path, arrived_at,
                  list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ','), lambda x: lower(trim(x, ' '))) AS hdr
           FROM landing_lines WHERE line_no = 1),
d AS (SELECT file_path, arrived_at, line_no,
             list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda f: CASE WHEN f = '' THEN NULL
                              WHEN regexp_full_match(f, '".*"') THEN nullif(replace(f[2:-2], '""', '"'), '') ELSE f END) AS fl
      FROM landing_lines WHERE line_no > 1 AND line <> ''),
j AS (SELECT d.*, h.hdr FROM d LEFT JOIN h USING (file_path, arrived_at))
SELECT file_path, arrived_at, line_no,
       CASE WHEN list_position(hdr, 'sls_ord_num') > 0 THEN fl[list_position(hdr, 'sls_ord_num')] END AS sls_ord_num,
       CASE WHEN list_position(hdr, 'sls_prd_key') > 0 THEN fl[list_position(hdr, 'sls_prd_key')] END AS sls_prd_key,
       CASE WHEN list_position(hdr, 'sls_cust_id') > 0 THEN fl[list_position(hdr, 'sls_cust_id')] END AS sls_cust_id,
       CASE WHEN list_position(hdr, 'sls_order_dt') > 0 THEN fl[list_position(hdr, 'sls_order_dt')] END AS sls_order_dt,
       CASE WHEN list_position(hdr, 'sls_ship_dt') > 0 THEN fl[list_position(hdr, 'sls_ship_dt')] END AS sls_ship_dt,
       CASE WHEN list_position(hdr, 'sls_due_dt') > 0 THEN fl[list_position(hdr, 'sls_due_dt')] END AS sls_due_dt,
       CASE WHEN list_position(hdr, 'sls_sales') > 0 THEN fl[list_position(hdr, 'sls_sales')] END AS sls_sales,
       CASE WHEN list_position(hdr, 'sls_quantity') > 0 THEN fl[list_position(hdr, 'sls_quantity')] END AS sls_quantity,
       CASE WHEN list_position(hdr, 'sls_price') > 0 THEN fl[list_position(hdr, 'sls_price')] END AS sls_price,
       CAST(len(fl) AS INTEGER) AS field_count, len(fl) <> coalesce(len(hdr), -1) AS is_malformed
FROM j
