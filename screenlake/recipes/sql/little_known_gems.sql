SELECT * FROM typed_title_ratings WHERE averageRating > 8 AND numVotes <= 100
