SELECT
    account,
    CAST(tier AS BIGINT) AS tier,
    CAST(logins AS BIGINT) AS logins,
    rating,
    credit,
    opened_on,
    timezone('UTC', timezone('Asia/Tokyo', seen_at)) AS seen_at,
    address IS NOT NULL AS has_address,
    CAST(address.postcode AS BIGINT) AS postcode,
    timezone('UTC', timezone('Asia/Tokyo', address.moved_at)) AS moved_at
FROM accounts
