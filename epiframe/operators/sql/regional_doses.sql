-- uses: campaign_doses
SELECT d.*, s.regiao AS region FROM campaign_doses d LEFT JOIN states s ON s.uf = d.state
