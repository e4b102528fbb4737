-- Customers without a know-your-customer status.
SELECT customer_id, kyc_status, country FROM customers WHERE kyc_status IS NULL OR kyc_status = ''
