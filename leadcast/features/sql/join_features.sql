-- uses: session_features
SELECT * FROM session_features
