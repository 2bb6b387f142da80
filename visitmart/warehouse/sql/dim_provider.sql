-- uses: stg_providers
SELECT md5(provider_id) AS provider_key, * FROM stg_providers
