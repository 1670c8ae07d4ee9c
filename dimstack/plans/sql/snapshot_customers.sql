-- uses: fact
SELECT customer_id, customer_name, city, registration_date, customer_status, customer_segment, email, phone_number,
       birth_date, occupation, income_band, kyc_status, scd_id, valid_from, valid_to
FROM snap
