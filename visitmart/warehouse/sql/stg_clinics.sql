SELECT * FROM clinics
