"""Common pieces of the DuckDB SQL that states what the jobs return.

The SQL runs over the same tables registered as views under their names.
``AS_OF`` is the default reporting day (UTC date of the newest movement);
``MOVES`` holds each movement id once with its UTC wall-clock time ``ts``.
"""

AS_OF = "params AS (SELECT CAST(max(timezone('UTC', created_at)) AS DATE) AS as_of FROM movements)"
MOVES = ("mv AS (SELECT DISTINCT id, product_id, sku, type, quantity, user_id, "
         "timezone('UTC', created_at) AS ts FROM movements)")
