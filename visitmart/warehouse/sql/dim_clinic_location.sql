SELECT md5(clinic_id) AS clinic_key, * FROM clinics
