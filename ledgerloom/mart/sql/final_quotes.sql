-- Of a currency's rates for one day, the one published last.
SELECT *
FROM fx_rates
WHERE usd_conv_rate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY currency_key, date_key ORDER BY conv_rate_key DESC NULLS LAST, usd_conv_rate DESC
) = 1
