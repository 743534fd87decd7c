-- uses: lookup_load
SELECT shop_subdomain FROM lookup_load
WHERE file_name = 'staff_subdomains.csv' AND shop_subdomain IS NOT NULL
