-- uses: state_distribution
SELECT * FROM state_distribution
