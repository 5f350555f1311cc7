-- uses: catalog_listings
SELECT DISTINCT * EXCLUDE (listed_at) FROM catalog_listings
