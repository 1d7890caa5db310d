-- uses: market_intelligence
SELECT * FROM market_intelligence
