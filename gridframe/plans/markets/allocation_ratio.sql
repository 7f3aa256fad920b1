-- uses: tabular_lines
WITH results AS (
    SELECT cell['OutAreaDisplayName'] AS out_area, cell['InAreaDisplayName'] AS in_area,
        cell['ContractType'] AS contract, TRY_CAST(cell['DateTime(UTC)'] AS TIMESTAMP) AS ts,
        nullif(TRY_CAST(cell['AllocatedCapacity[MW]'] AS DOUBLE), 'NaN') AS allocated,
        nullif(TRY_CAST(cell['RequestedCapacity[MW]'] AS DOUBLE), 'NaN') AS requested,
        nullif(TRY_CAST(cell['CapacityPrice[Currency/MWh]'] AS DOUBLE), 'NaN') AS price
    FROM tabular_lines
    WHERE feed = 'capacity_use' AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cell['InstanceCode'], ts, cell['ResolutionCode'], contract, cell['Category'], cell['Sequence'],
            out_area, in_area
        ORDER BY TRY_CAST(cell['UpdateTime(UTC)'] AS TIMESTAMP) DESC NULLS LAST, file_id DESC, line_no DESC
    ) = 1
)
SELECT out_area, in_area, contract, ts, sum(allocated) AS allocated_mw, sum(requested) AS requested_mw,
    100 * allocated_mw / nullif(requested_mw, 0) AS allocation_pct, avg(price) AS mean_price,
    ts = max(ts) OVER (PARTITION BY out_area, in_area, contract) AS is_latest
FROM results
GROUP BY out_area, in_area, contract, ts
