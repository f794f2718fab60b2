-- One row per purchase request id.
SELECT DISTINCT request_id, gigid, customername, customeremail, pricetype, requested_at FROM purchase_request
