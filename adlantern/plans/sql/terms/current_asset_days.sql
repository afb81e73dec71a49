-- The latest fetch of each asset in an ad and day, with the asset's role in the ad.
SELECT *, if(contains(resource_name, '~'), string_split(resource_name, '~')[-1], '') AS field_type
FROM asset_days
QUALIFY row_number() OVER (PARTITION BY resource_name, date ORDER BY fetched_at DESC) = 1
