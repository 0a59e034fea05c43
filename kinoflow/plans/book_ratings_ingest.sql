WITH {book_ratings}
SELECT reader_id, book_id, rating FROM book_ratings
