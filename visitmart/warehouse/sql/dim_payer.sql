SELECT md5(payer_id) AS payer_key, * FROM payers
