-- Accepted export rows as orders. Export rows typed: NA tokens and empty fields are NULL, text stripped of Unicode white space,
-- numbers parsed leniently with defaults, order time in four accepted layouts.
WITH n AS (
    SELECT row_no,
           CASE WHEN order_id = '' OR order_id IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS order_id,
           CASE WHEN kota_kabupaten = '' OR kota_kabupaten IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE kota_kabupaten END AS kota_kabupaten,
           CASE WHEN provinsi = '' OR provinsi IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE provinsi END AS provinsi,
           CASE WHEN product_categories = '' OR product_categories IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_categories END AS product_categories,
           CASE WHEN num_product_categories = '' OR num_product_categories IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE num_product_categories END AS num_product_categories,
           CASE WHEN opsi_pengiriman = '' OR opsi_pengiriman IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opsi_pengiriman END AS opsi_pengiriman,
           CASE WHEN waktu_pesanan_dibuat = '' OR waktu_pesanan_dibuat IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE waktu_pesanan_dibuat END AS waktu_pesanan_dibuat,
           CASE WHEN total_qty = '' OR total_qty IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE total_qty END AS total_qty,
           CASE WHEN total_weight_gr = '' OR total_weight_gr IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE total_weight_gr END AS total_weight_gr,
           CASE WHEN total_returned_qty = '' OR total_returned_qty IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE total_returned_qty END AS total_returned_qty,
           CASE WHEN status_pesanan = '' OR status_pesanan IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE status_pesanan END AS status_pesanan,
           CASE WHEN alasan_pembatalan = '' OR alasan_pembatalan IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE alasan_pembatalan END AS alasan_pembatalan,
           CASE WHEN source_file = '' OR source_file IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE source_file END AS source_file,
           CASE WHEN metode_pembayaran = '' OR metode_pembayaran IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE metode_pembayaran END AS metode_pembayaran,
           CASE WHEN total_diskon = '' OR total_diskon IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE total_diskon END AS total_diskon,
           CASE WHEN ongkos_kirim_dibayar_pembeli = '' OR ongkos_kirim_dibayar_pembeli IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ongkos_kirim_dibayar_pembeli END AS ongkos_kirim_dibayar_pembeli,
           CASE WHEN estimasi_potongan_ongkir = '' OR estimasi_potongan_ongkir IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE estimasi_potongan_ongkir END AS estimasi_potongan_ongkir,
           CASE WHEN total_pembayaran = '' OR total_pembayaran IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE total_pembayaran END AS total_pembayaran,
           CASE WHEN perkiraan_ongkos_kirim = '' OR perkiraan_ongkos_kirim IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE perkiraan_ongkos_kirim END AS perkiraan_ongkos_kirim
    FROM export_rows
),
c AS (
    SELECT row_no,
           coalesce(regexp_replace(order_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 'nan') AS order_id,
           coalesce(regexp_replace(kota_kabupaten, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 'nan') AS city,
           coalesce(regexp_replace(provinsi, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 'nan') AS province,
           coalesce(regexp_replace(product_categories, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 'nan') AS category_name,
           coalesce(CAST(trunc(try_cast(regexp_replace(num_product_categories, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38, 10))) AS INTEGER), 1) AS num_categories,
           coalesce(regexp_replace(opsi_pengiriman, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS method_name,
           CASE WHEN regexp_full_match(regexp_replace(waktu_pesanan_dibuat, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?')
                THEN try_strptime(regexp_replace(waktu_pesanan_dibuat, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS order_timestamp,
           coalesce(CAST(trunc(try_cast(regexp_replace(total_qty, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38, 10))) AS INTEGER), 0) AS total_qty,
           coalesce(CAST(trunc(try_cast(regexp_replace(total_weight_gr, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38, 10))) AS INTEGER), 0) AS total_weight_gr,
           coalesce(CAST(trunc(try_cast(regexp_replace(total_returned_qty, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38, 10))) AS INTEGER), 0) AS total_returned_qty,
           coalesce(regexp_replace(status_pesanan, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS status,
           regexp_replace(alasan_pembatalan, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS cancellation_reason,
           regexp_replace(source_file, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS source_file,
           CASE WHEN metode_pembayaran IS NULL THEN 'Unknown' ELSE regexp_replace(metode_pembayaran, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') END AS payment_method,
           coalesce(try_cast(round(try_cast(regexp_replace(total_diskon, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38, 10)), 2) AS DECIMAL(15, 2)), CAST(0 AS DECIMAL(15, 2))) AS discount_amount,
           coalesce(try_cast(round(try_cast(regexp_replace(ongkos_kirim_dibayar_pembeli, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38, 10)), 2) AS DECIMAL(15, 2)), CAST(0 AS DECIMAL(15, 2))) AS shipping_paid_by_buyer,
           coalesce(try_cast(round(try_cast(regexp_replace(estimasi_potongan_ongkir, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38, 10)), 2) AS DECIMAL(15, 2)), CAST(0 AS DECIMAL(15, 2))) AS estimated_shipping_discount,
           coalesce(try_cast(round(try_cast(regexp_replace(total_pembayaran, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38, 10)), 2) AS DECIMAL(15, 2)), CAST(0 AS DECIMAL(15, 2))) AS total_payment,
           coalesce(try_cast(round(try_cast(regexp_replace(perkiraan_ongkos_kirim, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38, 10)), 2) AS DECIMAL(15, 2)), CAST(0 AS DECIMAL(15, 2))) AS estimated_shipping_cost
    FROM n
)
,
k AS (
    SELECT c.*,
           substr(md5(city || province), 1, 20) AS customer_id,
           substr(md5(category_name), 1, 20) AS product_id,
           CASE WHEN method_name = '' THEN NULL ELSE substr(md5(method_name), 1, 20) END AS shipping_id
    FROM c
)
SELECT row_no, order_id, customer_id, product_id, shipping_id, total_qty, total_weight_gr, total_returned_qty,
       status, cancellation_reason, order_timestamp, strftime(order_timestamp, '%Y-%m') AS year_month, source_file
FROM k WHERE method_name <> '' AND order_timestamp IS NOT NULL
