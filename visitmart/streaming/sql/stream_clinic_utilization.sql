-- uses: mart_clinic_utilization_monthly
SELECT * FROM mart_clinic_utilization_monthly
